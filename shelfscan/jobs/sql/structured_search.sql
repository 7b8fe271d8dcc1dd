-- The second page of a must, should and must-not request, with totals.
WITH texts AS MATERIALIZED (
    SELECT index_name, index_type, doc_id, regexp_extract_all(lower(body), '[\pL\pM\pN_]+') AS words,
           len(words) AS dl
    FROM stored_docs
), filled AS (
    SELECT *, count(*) OVER whole AS n, avg(dl) OVER whole AS avgdl
    FROM texts WHERE dl > 0 WINDOW whole AS ()
), postings AS (
    SELECT index_name, index_type, doc_id, n, avgdl, dl, token, count(*) AS tf
    FROM (SELECT * EXCLUDE (words), unnest(words) AS token FROM filled) GROUP BY ALL
), impacts AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM postings)
), word_scores AS (
    SELECT index_name, index_type, doc_id, sum(impact) AS word_score
    FROM impacts WHERE token IN ('copper', 'kettle') GROUP BY ALL
), scores AS (
    SELECT index_name, index_type, doc_id, title,
           word_score + 1 + (regexp_matches(lower(title), '(^|[^\pL\pM\pN_])lan') IS TRUE)::INTEGER AS score
    FROM stored_docs JOIN word_scores USING (index_name, index_type, doc_id)
    WHERE index_type IN ('product', 'review') AND price > 5 AND price < 400 AND status IS DISTINCT FROM 'archived'
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, index_name, index_type, doc_id) AS hit_no, *,
       count(*) OVER () AS total_num, (count(*) OVER () + 19) // 20 AS total_page
FROM scores
QUALIFY hit_no BETWEEN 21 AND 40
