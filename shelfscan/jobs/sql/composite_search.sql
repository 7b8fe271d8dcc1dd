-- The pages of each call's first and last search.
WITH sections AS (
    SELECT *, CASE search_id WHEN min(search_id) OVER one_call THEN 'data'
                             WHEN max(search_id) OVER one_call THEN 'data_att' END AS section,
           if(paging.page_num >= 1, paging.page_num, 1)::BIGINT AS page_num,
           CASE WHEN paging IS NULL THEN 10 WHEN paging.page_size >= 1 THEN paging.page_size ELSE 20 END AS page_size,
           regexp_extract_all(lower(search_text), '[\pL\pM\pN_]+') AS asked
    FROM (SELECT DISTINCT * FROM text_searches) WINDOW one_call AS (PARTITION BY call_id)
), titles AS (
    SELECT index_name, index_type, doc_id, published_at, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS words
    FROM stored_docs
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY published_at DESC, index_type, doc_id) AS hit_no,
           if(section = 'data' AND paging IS NOT NULL, count(*) OVER (PARTITION BY search_id), NULL) AS total_num
    FROM sections JOIN titles USING (index_name) WHERE section IS NOT NULL AND list_has_any(words, asked)
)
SELECT call_id, section, hit_no, search_id, index_type, doc_id, total_num,
       (total_num + page_size - 1) // page_size AS total_page
FROM hits WHERE (hit_no - 1) // page_size + 1 = page_num
