-- The third page of a caller's own filter, with totals.
SELECT row_number() OVER (ORDER BY o_orderpriority, o_totalprice DESC, o_orderkey) AS hit_no,
       o_orderkey, o_orderpriority, o_totalprice,
       count(*) OVER () AS total_num, (count(*) OVER () + 19) // 20 AS total_page
FROM orders
WHERE o_orderstatus = 'F' AND o_totalprice > 100000
QUALIFY hit_no BETWEEN 41 AND 60
