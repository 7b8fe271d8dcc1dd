-- The documents that no delete names.
SELECT index_name, index_type, doc_id, title
FROM stored_docs ANTI JOIN (SELECT * FROM doc_writes WHERE op = 'delete') USING (index_name, index_type, doc_id)
