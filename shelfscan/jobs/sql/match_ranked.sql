-- The 200 bodies most relevant to a few words.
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
), scores AS (
    SELECT index_name, index_type, doc_id, sum(impact) AS score
    FROM impacts JOIN (SELECT unnest(['copper', 'kettle', 'the', 'kettle']) AS token) USING (token)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, index_name, index_type, doc_id) AS hit_no,
       index_name, index_type, doc_id, score
FROM scores
QUALIFY hit_no <= 200
