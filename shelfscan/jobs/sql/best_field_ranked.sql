-- The 200 documents whose best field is most relevant.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, field, regexp_extract_all(lower(text), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM (
        SELECT index_name, index_type, doc_id, 'title' AS field, title AS text FROM stored_docs
        UNION ALL
        SELECT index_name, index_type, doc_id, 'body', body FROM stored_docs
        UNION ALL
        SELECT index_name, index_type, doc_id, 'seller.name', seller.name FROM stored_docs
    )
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS (PARTITION BY field)
), postings AS (
    SELECT index_name, index_type, doc_id, field, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY field, token) AS df FROM postings)
), field_scores AS (
    SELECT index_name, index_type, doc_id, field, sum(impact) AS score
    FROM impacts WHERE token IN ('oak', 'lantern', 'supply') GROUP BY ALL
), scores AS (
    SELECT index_name, index_type, doc_id, max(score) AS score FROM field_scores GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, index_name, index_type, doc_id) AS hit_no,
       index_name, index_type, doc_id, score
FROM scores
QUALIFY hit_no <= 200
