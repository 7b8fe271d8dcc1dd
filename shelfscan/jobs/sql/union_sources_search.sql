-- One search over three tables with different columns.
WITH store AS (
    SELECT 'documents' AS index_name, lang AS index_type, doc_id::VARCHAR AS doc_id, text, NULL AS url
    FROM documents
    UNION ALL
    SELECT 'pages', 'page', page_id::VARCHAR, NULL, url FROM pages
    UNION ALL
    SELECT 'conversations', role, conv_id::VARCHAR || '-' || turn::VARCHAR, text, NULL FROM conversations
), tokenized AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN_]+') AS text_tokens,
           regexp_extract_all(lower(url), '[\pL\pM\pN_]+') AS url_tokens
    FROM store
)
SELECT index_name, index_type, doc_id, url, length(text)::INTEGER AS text_length
FROM tokenized
WHERE (list_contains(text_tokens, 'und') OR list_contains(url_tokens, 'de'))
  AND list_contains(text_tokens, 'nicht') IS NOT TRUE
