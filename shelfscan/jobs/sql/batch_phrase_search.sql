-- The ten best hits of each search, taken as a phrase.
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
), phrases AS (
    SELECT DISTINCT search_id, index_name, regexp_extract_all(lower(search_text), '[\pL\pM\pN_]+') AS phrase
    FROM text_searches
), asked AS (
    SELECT search_id, index_name, len(phrase) AS needed, unnest(phrase) AS token,
           generate_subscripts(phrase, 1) AS word_no
    FROM phrases
), occurrences AS (
    SELECT * EXCLUDE (words), unnest(words) AS token, generate_subscripts(words, 1) AS place FROM filled
), starts AS (
    SELECT search_id, index_type, doc_id, dl, avgdl, needed, place - word_no AS start, count(*) AS in_place
    FROM asked JOIN occurrences USING (index_name, token) GROUP BY ALL
), found AS (
    SELECT search_id, index_type, doc_id, dl, avgdl, count(*) AS tf FROM starts WHERE in_place = needed GROUP BY ALL
), rarity AS (
    SELECT search_id, sum(idf) AS idf
    FROM asked JOIN (SELECT DISTINCT index_name, token, idf FROM impacts) USING (index_name, token) GROUP BY ALL
), scores AS (
    SELECT *, idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
    FROM found JOIN rarity USING (search_id)
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, index_type, doc_id) AS hit_no,
       index_type, doc_id, score
FROM scores
QUALIFY hit_no <= 10
