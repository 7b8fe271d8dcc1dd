-- The 50 dearest hits as typed records with marked titles.
WITH hits AS (
    SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN_]+') AS words,
           regexp_extract_all(title, '[\pL\pM\pN_]+|[^\pL\pM\pN_]+') AS pieces
    FROM stored_docs
    WHERE list_has_any(words, ['copper', 'kettle']) AND NOT list_contains(words, 'broken')
)
SELECT row_number() OVER (ORDER BY price DESC, index_name, index_type, doc_id) AS hit_no,
       index_name, index_type, doc_id,
       CASE WHEN regexp_full_match(doc_id, '[0-9]{1,18}') THEN doc_id::BIGINT END AS numeric_id,
       array_to_string(list_transform(pieces, lambda x:
           if(regexp_full_match(lower(x), 'copper|kettle|lan.*'), '<b>' || x || '</b>', x)), '') AS title,
       price, published_at::DATE AS published_on
FROM hits
QUALIFY hit_no <= 50
