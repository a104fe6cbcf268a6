SELECT test, failures, failures = 0 AS passed
FROM (
    SELECT 'cells_unique' AS test, count(*) AS failures
        FROM (SELECT 1 FROM day_cells GROUP BY item_id, store_id, d HAVING count(*) > 1)
    UNION ALL SELECT 'closures_unique', count(*)
        FROM (SELECT 1 FROM store_closures GROUP BY store_id, date HAVING count(*) > 1)
    UNION ALL SELECT 'cells_item_filled', count(*) FROM day_cells WHERE item_id IS NULL
    UNION ALL SELECT 'cells_store_filled', count(*) FROM day_cells WHERE store_id IS NULL
    UNION ALL SELECT 'cells_known_day', count(*) FROM day_cells ANTI JOIN calendar USING (d)
    UNION ALL SELECT 'cells_not_negative', count(*) FROM day_cells WHERE units < 0
    UNION ALL SELECT 'price_filled', count(*) FROM sell_prices WHERE sell_price IS NULL
    UNION ALL SELECT 'price_positive', count(*) FROM sell_prices WHERE sell_price <= 0
    UNION ALL SELECT 'event_type_1_allowed', count(*)
        FROM calendar WHERE event_type_1 NOT IN ('Cultural', 'National', 'Religious', 'Sporting')
    UNION ALL SELECT 'event_type_2_allowed', count(*)
        FROM calendar WHERE event_type_2 NOT IN ('Cultural', 'National', 'Religious', 'Sporting')
    UNION ALL SELECT 'joins_keep_rows', abs(count(*) - (SELECT count(*) FROM day_cells))
        FROM day_cells
        JOIN calendar USING (d)
        LEFT JOIN sell_prices USING (item_id, store_id, wm_yr_wk)
        LEFT JOIN store_closures USING (store_id, date)
)
