-- Documents whose text holds one exact word.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS title_tokens,
           regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS body_tokens
    FROM stored_docs
)
SELECT 1 AS search_no, index_name, index_type, doc_id FROM docs
WHERE list_contains(title_tokens, 'kettle')
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM docs
WHERE list_contains(body_tokens, 'café')
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM docs
WHERE list_contains(body_tokens, 'x_200')
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM docs
WHERE list_contains(title_tokens, 'copper kettle')
