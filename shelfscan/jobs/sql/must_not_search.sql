-- Everything that no must-not clause matches.
SELECT index_name, index_type, doc_id, status, price
FROM stored_docs
WHERE (
    status = 'archived'
    OR list_contains(tags, 'clearance')
    OR contains(' ' || array_to_string(regexp_extract_all(lower(body), '[\pL\pM\pN_]+'), ' ') || ' ', ' out of stock ')
    OR price > 0 AND price < 5
) IS NOT TRUE
