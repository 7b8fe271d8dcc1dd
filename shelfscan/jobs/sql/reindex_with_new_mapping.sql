-- All but archived documents, converted to the new schema.
SELECT index_name || '_v2' AS index_name, index_type, doc_id, TRY_CAST(stock AS INTEGER) AS stock,
       published_at::DATE AS published_on,
       CASE WHEN json_type(given) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN given::DOUBLE END AS weight,
       NULL::VARCHAR AS summary
FROM (SELECT *, CASE WHEN json_valid(extra) THEN json_extract(extra, '$.weight') END AS given FROM stored_docs)
WHERE status IS DISTINCT FROM 'archived'
