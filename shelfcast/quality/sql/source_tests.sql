SELECT test, failures, failures = 0 AS passed
FROM (
    SELECT 'sales_raw.unique_key' AS test, count(*) AS failures
        FROM (SELECT 1 FROM sales_raw GROUP BY item_id, store_id, week_idx HAVING count(*) > 1)
    UNION ALL SELECT 'sell_prices.unique_key', count(*)
        FROM (SELECT 1 FROM sell_prices GROUP BY store_id, item_id, wm_yr_wk HAVING count(*) > 1)
    UNION ALL SELECT 'calendar.unique_d', count(*)
        FROM (SELECT 1 FROM calendar GROUP BY d HAVING count(d) > 1)
    UNION ALL SELECT 'calendar.unique_date', count(*)
        FROM (SELECT 1 FROM calendar GROUP BY date HAVING count(date) > 1)
    UNION ALL SELECT 'sales_raw.not_null_item_id', count(*) - count(item_id) FROM sales_raw
    UNION ALL SELECT 'sales_raw.not_null_store_id', count(*) - count(store_id) FROM sales_raw
    UNION ALL SELECT 'sales_raw.not_null_week_idx', count(*) - count(week_idx) FROM sales_raw
    UNION ALL SELECT 'sell_prices.not_null_store_id', count(*) - count(store_id) FROM sell_prices
    UNION ALL SELECT 'sell_prices.not_null_item_id', count(*) - count(item_id) FROM sell_prices
    UNION ALL SELECT 'sell_prices.not_null_wm_yr_wk', count(*) - count(wm_yr_wk) FROM sell_prices
    UNION ALL SELECT 'calendar.not_null_d', count(*) - count(d) FROM calendar
    UNION ALL SELECT 'calendar.not_null_date', count(*) - count(date) FROM calendar
    UNION ALL SELECT 'sell_prices.known_week', count(*)
        FROM sell_prices WHERE wm_yr_wk NOT IN (SELECT wm_yr_wk FROM calendar)
)
