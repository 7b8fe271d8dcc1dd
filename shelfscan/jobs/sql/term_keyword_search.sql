-- Documents by the whole value of a keyword.
SELECT 1 AS search_no, index_name, index_type, doc_id FROM stored_docs
WHERE status = 'live'
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM stored_docs
WHERE list_contains(tags, 'sale')
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM stored_docs
WHERE list_contains(tags, 'limited edition')
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM stored_docs
WHERE seller.city = 'velmora'
UNION ALL
SELECT 5, index_name, index_type, doc_id FROM stored_docs
WHERE title = 'copper kettle'
