-- Documents by regular expressions that cover a whole word or keyword.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS title_tokens,
           regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS body_tokens
    FROM stored_docs
)
SELECT 1 AS search_no, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(title_tokens, lambda x: regexp_full_match(x, 'lamp|kettles?'))) > 0
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(body_tokens, lambda x: regexp_full_match(x, 'gr[ae]y'))) > 0
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM docs
WHERE regexp_full_match(code, 'kx-[0-9]{5}')
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM docs
WHERE regexp_full_match(code, '(KX|AB)-[0-9]+')
UNION ALL
SELECT 5, index_name, index_type, doc_id FROM docs
WHERE list_contains(title_tokens, 'Lamp')
