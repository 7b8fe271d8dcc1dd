-- The found documents of each list of ids, in the order asked for.
WITH asked AS (
    SELECT get_id, index_name, index_type, unnest(doc_ids) AS doc_id, generate_subscripts(doc_ids, 1) AS place
    FROM (SELECT DISTINCT * FROM get_requests) WHERE list_count(doc_ids) = len(doc_ids)
)
SELECT get_id, (row_number() OVER (PARTITION BY get_id ORDER BY place))::INTEGER AS result_no,
       place::INTEGER AS asked_no, doc_id, title, stock
FROM asked JOIN stored_docs USING (index_name, index_type, doc_id)
