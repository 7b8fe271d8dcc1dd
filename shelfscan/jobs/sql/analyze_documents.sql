-- Each document's tokens, lengths and commonest body token.
-- Unicode lower-cases İ to two code points, which DuckDB has to be told.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id,
           coalesce(regexp_extract_all(lower(replace(title, 'İ', 'i̇')), '[\pL\pM\pN_]+'), []) AS title_tokens,
           coalesce(regexp_extract_all(lower(replace(body, 'İ', 'i̇')), '[\pL\pM\pN_]+'), []) AS words
    FROM stored_docs
), counts AS (
    SELECT index_name, index_type, doc_id, token, count(*) AS tf
    FROM (SELECT index_name, index_type, doc_id, unnest(words) AS token FROM texts) GROUP BY ALL
), commonest AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY index_name, index_type, doc_id ORDER BY tf DESC, token) = 1
)
SELECT index_name, index_type, doc_id, title_tokens, len(words)::INTEGER AS body_length,
       len(list_distinct(words))::INTEGER AS body_terms, token AS top_token, coalesce(tf, 0)::INTEGER AS top_tf
FROM texts LEFT JOIN commonest USING (index_name, index_type, doc_id)
