-- The total and first ten hits of each prefix search.
WITH units AS (
    SELECT index_name, index_type, doc_id, 'title' AS field_name,
           unnest(regexp_extract_all(lower(title), '[\pL\pM\pN_]+')) AS unit
    FROM stored_docs
    UNION SELECT index_name, index_type, doc_id, 'body', unnest(regexp_extract_all(lower(body), '[\pL\pM\pN_]+'))
          FROM stored_docs
    UNION SELECT index_name, index_type, doc_id, 'code', code FROM stored_docs
    UNION SELECT index_name, index_type, doc_id, 'status', status FROM stored_docs
    UNION SELECT index_name, index_type, doc_id, 'tags', unnest(tags) FROM stored_docs
), queries AS MATERIALIZED (
    SELECT DISTINCT query_id, index_name, field_name, lower(coalesce(field_value, '')) AS wanted,
           field_name IN ('title', 'body', 'code', 'status', 'tags') AS accepted
    FROM field_queries WHERE query_type = 'prefix'
), hits AS (
    SELECT DISTINCT query_id, index_type, doc_id
    FROM queries JOIN units USING (index_name, field_name) WHERE starts_with(unit, wanted)
), answers AS (
    SELECT query_id, count(*) AS total,
           list(index_type || '/' || doc_id ORDER BY index_type, doc_id)[:10] AS result
    FROM hits GROUP BY ALL
)
SELECT query_id, if(accepted, coalesce(total, 0), NULL) AS total, if(accepted, coalesce(result, []), NULL) AS result
FROM queries LEFT JOIN answers USING (query_id)
