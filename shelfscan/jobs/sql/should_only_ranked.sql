-- Every hit of four alternatives, with its summed score.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM stored_docs
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS ()
), postings AS (
    SELECT index_name, index_type, doc_id, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM postings)
), sold AS (
    SELECT ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf
    FROM (SELECT count(status) AS n, count(*) FILTER (status = 'sold') AS df FROM stored_docs)
), met AS (
    SELECT index_name, index_type, doc_id, impact AS score FROM impacts WHERE token = 'teapot'
    UNION ALL
    SELECT index_name, index_type, doc_id, (SELECT idf FROM sold) FROM stored_docs WHERE status = 'sold'
    UNION ALL
    SELECT index_name, index_type, doc_id, 1 FROM stored_docs WHERE price > 100 AND price < 200
    UNION ALL
    SELECT index_name, index_type, doc_id, 1 FROM stored_docs WHERE stock = 1
)
SELECT index_name, index_type, doc_id, sum(score) AS score, count(*)::INTEGER AS matched FROM met GROUP BY ALL
