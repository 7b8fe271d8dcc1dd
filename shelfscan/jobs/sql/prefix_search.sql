-- Documents by the start of a word or keyword.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS title_tokens,
           regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS body_tokens
    FROM stored_docs
)
SELECT 1 AS search_no, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(title_tokens, lambda x: starts_with(x, 'lan'))) > 0
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(body_tokens, lambda x: starts_with(x, 'grö'))) > 0
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM docs
WHERE starts_with(code, 'kx-1')
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(tags, lambda x: starts_with(x, 'sale'))) > 0
