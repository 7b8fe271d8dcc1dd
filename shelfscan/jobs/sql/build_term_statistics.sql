-- The word statistics of each collection and field.
-- Unicode lower-cases İ to two code points, which DuckDB has to be told.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, field, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '[\pL\pM\pN_]+') AS words,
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
), counts AS (
    SELECT index_name, field, token, n, avgdl, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM postings GROUP BY ALL
)
SELECT index_name, field AS field_name, token, df, total_tf, n AS doc_count, avgdl AS avg_length,
       ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf
FROM counts
