-- What is searched for and not found, per collection.
-- Unicode lower-cases İ to two code points, which DuckDB has to be told.
WITH held AS (
    SELECT index_name, index_type, doc_id, unnest(regexp_extract_all(lower(replace(both_fields, 'İ', 'i̇')), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT *, concat_ws(' ', title, body) AS both_fields FROM stored_docs)
), asked AS (
    SELECT search_id, index_name, unnest(regexp_extract_all(lower(replace(search_text, 'İ', 'i̇')), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT DISTINCT * FROM text_searches)
), failed AS (
    SELECT *, array_to_string(regexp_extract_all(lower(replace(search_text, 'İ', 'i̇')), '[\pL\pM\pN_]+'), ' ') AS words
    FROM text_searches
    WHERE search_id NOT IN (SELECT search_id FROM asked SEMI JOIN held USING (index_name, token))
)
SELECT index_name, words, count(DISTINCT search_id) AS searches, max(sent_at) AS last_sent_at
FROM failed WHERE words <> '' GROUP BY ALL
