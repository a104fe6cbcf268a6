SELECT source, item_id, store_id, period, count(*) AS n_rows,
       if(source = 'sales_raw', NULL, count(DISTINCT value)) AS n_values
FROM (
    SELECT 'sales_raw' AS source, item_id, store_id, week_idx::VARCHAR AS period, NULL AS value
    FROM sales_raw
    UNION ALL SELECT 'sales_long', item_id, store_id, d, units::VARCHAR FROM day_cells
    UNION ALL SELECT 'sell_prices', item_id, store_id, wm_yr_wk::VARCHAR, sell_price::VARCHAR
    FROM sell_prices
)
GROUP BY source, item_id, store_id, period
HAVING count(*) > 1
