-- The ten best hits of each search, by the better of title and body.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, field, regexp_extract_all(lower(text), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM (
        SELECT index_name, index_type, doc_id, 'title' AS field, title AS text FROM stored_docs
        UNION ALL
        SELECT index_name, index_type, doc_id, 'body', body FROM stored_docs
    )
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS (PARTITION BY index_name, field)
), postings AS (
    SELECT index_name, index_type, doc_id, field, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY index_name, field, token) AS df FROM postings)
), asked AS (
    SELECT search_id, index_name, unnest(regexp_extract_all(lower(search_text), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT DISTINCT * FROM text_searches)
), field_scores AS (
    SELECT search_id, index_type, doc_id, field, sum(impact) AS score
    FROM asked JOIN impacts USING (index_name, token) GROUP BY ALL
), scores AS (
    SELECT search_id, index_type, doc_id, max(score) AS score FROM field_scores GROUP BY ALL
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, index_type, doc_id) AS hit_no,
       index_type, doc_id, score
FROM scores
QUALIFY hit_no <= 10
