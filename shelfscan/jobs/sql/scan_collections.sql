-- The documents of chosen collections and types.
SELECT index_name, index_type, doc_id, title, tags, stock, published_at, seller.shipping.days AS shipping_days
FROM stored_docs
WHERE index_name IN ('market_main', 'help_center') AND index_type IN ('product', 'article', 'Review')
