-- Documents with a value strictly between two ends.
WITH docs AS (
    SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS title_tokens,
           regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS body_tokens
    FROM stored_docs
)
SELECT 1 AS search_no, index_name, index_type, doc_id FROM docs
WHERE price > 5 AND price < 20
UNION ALL
SELECT 2, index_name, index_type, doc_id FROM docs
WHERE published_at > TIMESTAMP '2024-06-01' AND published_at < TIMESTAMP '2024-09-01'
UNION ALL
SELECT 3, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(ratings, lambda x: x > 2 AND x < 4)) > 0
UNION ALL
SELECT 4, index_name, index_type, doc_id FROM docs
WHERE code > 'kx-1' AND code < 'kx-3'
UNION ALL
SELECT 5, index_name, index_type, doc_id FROM docs
WHERE len(list_filter(title_tokens, lambda x: x > 'lamp' AND x < 'lanyard')) > 0
UNION ALL
SELECT 6, index_name, index_type, doc_id FROM docs
WHERE seller.shipping.days > 2 AND seller.shipping.days < 10
