-- Every hit of a sorted result with its position and page.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY price DESC, published_at, index_name, index_type, doc_id) AS hit_no, *
    FROM stored_docs WHERE status IS DISTINCT FROM 'draft'
)
SELECT hit_no, (hit_no + 19) // 20 AS page_num, (count(*) OVER () + 19) // 20 AS total_page,
       index_name, index_type, doc_id, price
FROM numbered
