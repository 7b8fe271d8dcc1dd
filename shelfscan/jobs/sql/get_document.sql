-- The answer to each single read.
SELECT get_id, stored IS NOT NULL AS found, title, price, tags, seller.city AS seller_city
FROM (SELECT DISTINCT get_id, index_name, index_type, doc_id FROM get_requests WHERE doc_id IS NOT NULL)
LEFT JOIN (SELECT *, TRUE AS stored FROM stored_docs) USING (index_name, index_type, doc_id)
