-- The nDCG at 10 of each search's graded documents.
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
), pairs AS (
    SELECT search_id, index_name, index_type, doc_id, avg(grade) AS gain
    FROM judgments SEMI JOIN stored_docs USING (index_name, index_type, doc_id)
    WHERE grade IS NOT NULL AND search_id IN (SELECT search_id FROM text_searches) GROUP BY ALL
), evidence AS (
    SELECT * FROM pairs
    LEFT JOIN (SELECT search_id, token FROM asked) USING (search_id)
    LEFT JOIN impacts USING (index_name, index_type, doc_id, token)
), scores AS (
    SELECT search_id, index_name, index_type, doc_id, gain, coalesce(sum(impact), 0) AS score FROM evidence GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY gain DESC) AS ideal,
           row_number() OVER (
               PARTITION BY search_id ORDER BY round(score, 6) DESC, index_name, index_type, doc_id) AS reached
    FROM scores
)
SELECT search_id, count(*) AS judged,
       sum(gain / log2(reached + 1)) FILTER (reached <= 10)
       / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
FROM placed GROUP BY ALL
