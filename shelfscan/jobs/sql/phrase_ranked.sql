-- Every body that holds one of two phrases, with its score.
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
), phrases (search_no, first_word, second_word) AS (
    VALUES (1, 'free', 'shipping'), (2, 'very', 'very')
), neighbours AS (
    SELECT * EXCLUDE (words), unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM filled
), found AS (
    SELECT search_no, index_name, index_type, doc_id, first_word, second_word, dl, avgdl, count(*) AS tf
    FROM neighbours JOIN phrases USING (first_word, second_word) GROUP BY ALL
), rarity AS (
    SELECT DISTINCT token, idf FROM impacts
)
SELECT search_no, index_name, index_type, doc_id, tf::INTEGER AS tf,
       (a.idf + b.idf) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
FROM found JOIN rarity a ON a.token = first_word JOIN rarity b ON b.token = second_word
