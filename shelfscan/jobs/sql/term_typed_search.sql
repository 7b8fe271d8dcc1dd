-- Documents by an exact number, truth value or date.
SELECT 1 AS search_no, index_name, index_type, doc_id FROM stored_docs
WHERE price = 20
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM stored_docs
WHERE stock = 9007199254740993
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM stored_docs
WHERE list_contains(ratings, 1)
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM stored_docs
WHERE NOT active
UNION ALL
SELECT 5, index_name, index_type, doc_id FROM stored_docs
WHERE published_at = TIMESTAMP '2025-02-01'
