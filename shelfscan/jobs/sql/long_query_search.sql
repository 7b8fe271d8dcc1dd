-- The five best documents for each passage.
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM documents
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS ()
), postings AS (
    SELECT doc_id, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM postings)
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN_]+')) AS token FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(impact) AS score FROM asked JOIN impacts USING (token) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id) AS hit_no,
       doc_id, score
FROM scores
QUALIFY hit_no <= 5
