SELECT 'sale_before_launch' AS rule, item_id, store_id, date, units
FROM enriched WHERE is_pre_launch AND units > 0
UNION ALL SELECT 'unpriced_after_launch', item_id, store_id, date, units
FROM enriched WHERE NOT is_pre_launch AND sell_price IS NULL
UNION ALL SELECT 'sale_without_price', item_id, store_id, date, units
FROM enriched WHERE units > 0 AND sell_price IS NULL
