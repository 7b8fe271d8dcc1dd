-- Searches and response times per collection and day.
SELECT index_name, sent_at::DATE AS sent_on, count(*) AS searches, count(paging) AS paged,
       sum(took_ms)::BIGINT AS total_ms, max(took_ms) AS max_ms
FROM (SELECT DISTINCT * FROM text_searches) GROUP BY ALL
