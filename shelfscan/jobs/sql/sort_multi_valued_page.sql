-- The seventh page of the store, sorted by multi-valued and nested fields.
WITH keyed AS (
    SELECT index_name, index_type, doc_id,
           list_max(ratings) AS top_rating, list_min(tags) AS first_tag, seller.shipping.fee AS fee
    FROM stored_docs
)
SELECT row_number() OVER (ORDER BY top_rating DESC, first_tag, fee DESC, index_name, index_type, doc_id) AS hit_no, *
FROM keyed
QUALIFY hit_no BETWEEN 121 AND 140
