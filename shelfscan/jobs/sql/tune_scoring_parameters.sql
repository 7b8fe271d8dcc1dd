-- How well each choice of BM25 parameters agrees with raters' grades.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM stored_docs
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS (PARTITION BY index_name)
), postings AS (
    SELECT index_name, index_type, doc_id, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY index_name, token) AS df FROM postings)
), asked AS (
    SELECT search_id, index_name, unnest(regexp_extract_all(lower(search_text), '[\pL\pM\pN_]+')) AS token
    FROM (SELECT DISTINCT * FROM text_searches)
), pairs AS (
    SELECT search_id, index_name, index_type, doc_id, avg(grade) AS gain
    FROM judgments SEMI JOIN stored_docs USING (index_name, index_type, doc_id)
    WHERE grade IS NOT NULL AND search_id IN (SELECT search_id FROM text_searches) GROUP BY ALL
), evidence AS (
    SELECT * FROM pairs
    LEFT JOIN (SELECT search_id, token FROM asked) USING (search_id)
    LEFT JOIN impacts USING (index_name, index_type, doc_id, token)
), grid AS (
    SELECT k1::DECIMAL(3, 2) AS k1, unnest([0, 0.25, 0.5, 0.75, 1])::DECIMAL(3, 2) AS b
    FROM (SELECT unnest([0.6, 1.2, 2]) AS k1)
), scores AS (
    SELECT k1, b, search_id, index_name, index_type, doc_id, gain,
           round(coalesce(sum(idf * (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avgdl))), 0), 6) AS score
    FROM evidence, grid GROUP BY ALL
), agreements AS (
    SELECT k1, b, count(*) AS comparisons, avg((sign(higher.score - lower.score) + 1) / 2) AS agreement
    FROM scores higher JOIN scores lower USING (k1, b, search_id) WHERE higher.gain > lower.gain GROUP BY ALL
)
SELECT k1, b, coalesce(comparisons, 0) AS comparisons, agreement,
       row_number() OVER (ORDER BY agreement DESC, k1, b) = 1 AS best
FROM grid LEFT JOIN agreements USING (k1, b)
