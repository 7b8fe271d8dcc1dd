-- The total and page figures of each paged search.
WITH held AS (
    SELECT index_name, index_type, doc_id, unnest(regexp_extract_all(lower(both_fields), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT *, concat_ws(' ', title, body) AS both_fields FROM stored_docs)
), asked AS (
    SELECT search_id, index_name, unnest(regexp_extract_all(lower(search_text), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT DISTINCT * FROM text_searches)
), totals AS (
    SELECT search_id, count(DISTINCT (index_type, doc_id)) AS total
    FROM asked JOIN held USING (index_name, token) GROUP BY ALL
), paged AS (
    SELECT DISTINCT search_id, if(paging.page_num >= 1, paging.page_num, 1)::BIGINT AS page_num,
           if(paging.page_size >= 1, paging.page_size, 20) AS page_size, coalesce(total, 0) AS total_num
    FROM text_searches LEFT JOIN totals USING (search_id) WHERE paging IS NOT NULL
)
SELECT search_id, page_num::INTEGER AS page_num, page_size, total_num,
       (total_num + page_size - 1) // page_size AS total_page,
       greatest(0, least(page_size, total_num - (paged.page_num - 1) * page_size))::INTEGER AS on_page
FROM paged
