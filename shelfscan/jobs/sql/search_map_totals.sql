-- The total and ten newest hits of each saved search.
WITH searches AS (
    SELECT saved_id, index_types, field_name,
           list_transform(coalesce(must, []), lambda x: lower(coalesce(x, ''))) AS all_of,
           list_transform(coalesce(should, []), lambda x: lower(coalesce(x, ''))) AS one_of,
           list_transform(coalesce(must_not, []), lambda x: lower(coalesce(x, ''))) AS none_of
    FROM saved_searches WHERE len(all_of) + len(one_of) + len(none_of) > 0
), texts AS (
    SELECT index_name, index_type, doc_id, published_at, unnest(['title', 'body', 'other']) AS field,
           coalesce(regexp_extract_all(lower(unnest([title, body, NULL])), '[\pL\pM\pN_]+'), []) AS words
    FROM stored_docs
), answers AS (
    SELECT saved_id, count(*) AS total,
           list(concat_ws('/', index_name, index_type, doc_id)
                ORDER BY published_at DESC, index_name, index_type, doc_id)[:10] AS result
    FROM searches JOIN texts ON field = if(field_name IN ('title', 'body'), field_name, 'other')
    WHERE (len(index_types) = 0 OR list_contains(index_types, index_type))
      AND list_has_all(words, all_of) AND NOT list_has_any(words, none_of)
      AND (len(all_of) > 0 OR len(one_of) = 0 OR list_has_any(words, one_of))
    GROUP BY ALL
)
SELECT saved_id, coalesce(total, 0) AS total, coalesce(result, []) AS result
FROM searches LEFT JOIN answers USING (saved_id)
