-- Documents by wildcard patterns.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS title_tokens,
           regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS body_tokens
    FROM stored_docs
)
SELECT 1 AS search_no, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(title_tokens, lambda x: x LIKE 'k_t%e')) > 0
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(body_tokens, lambda x: x LIKE '%ern')) > 0
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM docs
WHERE starts_with(code, 'kx_')
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM docs
WHERE code LIKE '_z-_____'
UNION ALL
SELECT 5, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(tags, lambda x: starts_with(x, '50%_'))) > 0
