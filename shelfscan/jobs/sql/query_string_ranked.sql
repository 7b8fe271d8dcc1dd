-- The 200 best hits of +Kettle "cast iron" lan* AND -title:br?ken.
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
), phrases AS (
    SELECT *, len(list_filter(list_zip(words, words[2:]), lambda x: x[1] = 'cast' AND x[2] = 'iron')) AS tf
    FROM filled WHERE list_contains(words, 'kettle')
), phrase_idf AS (
    SELECT coalesce(sum(idf), 0) AS idf
    FROM (SELECT DISTINCT token, idf FROM impacts WHERE token IN ('cast', 'iron'))
), word_scores AS (
    SELECT index_name, index_type, doc_id, sum(impact) AS word_score
    FROM impacts WHERE token IN ('kettle', 'and') GROUP BY ALL
), scores AS (
    SELECT index_name, index_type, doc_id,
           word_score
           + (SELECT idf FROM phrase_idf) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
           + (len(list_filter(words, lambda x: starts_with(x, 'lan'))) > 0)::INTEGER AS score
    FROM phrases
    JOIN word_scores USING (index_name, index_type, doc_id)
    JOIN stored_docs USING (index_name, index_type, doc_id)
    WHERE title IS NULL
       OR len(list_filter(regexp_extract_all(lower(title), '[\pL\pM\pN_]+'), lambda x: x LIKE 'br_ken')) = 0
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, index_name, index_type, doc_id) AS hit_no,
       index_name, index_type, doc_id, score
FROM scores
QUALIFY hit_no <= 200
