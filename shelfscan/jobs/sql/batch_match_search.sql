-- Each search's relevance-ranked page of bodies, with its total.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM stored_docs
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS (PARTITION BY index_name)
), postings AS (
    SELECT index_name, index_type, doc_id, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY index_name, token) AS df FROM postings)
), asked AS (
    SELECT search_id, index_name, unnest(regexp_extract_all(lower(search_text), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT DISTINCT * FROM text_searches)
), scores AS (
    SELECT search_id, index_type, doc_id, sum(impact) AS score
    FROM asked JOIN impacts USING (index_name, token) GROUP BY ALL
), pages_asked AS (
    SELECT DISTINCT search_id, if(paging.page_num >= 1, paging.page_num, 1)::BIGINT AS page_num,
           CASE WHEN paging IS NULL THEN 10 WHEN paging.page_size >= 1 THEN paging.page_size ELSE 20 END AS page_size
    FROM text_searches
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, index_type, doc_id) AS hit_no,
       index_type, doc_id, score, count(*) OVER (PARTITION BY search_id) AS total
FROM scores JOIN pages_asked USING (search_id)
QUALIFY (hit_no - 1) // page_size + 1 = page_num
