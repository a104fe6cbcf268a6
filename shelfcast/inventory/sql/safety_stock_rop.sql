WITH errors AS (
    SELECT model, item_id, store_id, lead_days, unnest([90, 95, 98]) AS service_pct,
           count(*) AS n_blocks, list(error::DECIMAL(24, 3) ORDER BY error) AS sorted
    FROM blocks GROUP BY model, item_id, store_id, lead_days
),
demand AS (
    SELECT model, item_id, store_id, lead_days, sum(forecast)::DECIMAL(24, 3) AS lead_demand
    FROM (SELECT *, unnest([3, 7, 14]) AS lead_days FROM forecast_values WHERE first_day = 1942)
    WHERE d_num < 1942 + lead_days
    GROUP BY ALL HAVING count(*) = lead_days
)
SELECT model, item_id, store_id, lead_days, service_pct, n_blocks, lead_demand,
       sorted[(service_pct * n_blocks + 99) // 100] AS safety_stock,
       (lead_demand + safety_stock)::DECIMAL(24, 3) AS reorder_point,
       (safety_stock * sell_price)::DECIMAL(35, 5) AS stock_value
FROM errors
JOIN demand USING (model, item_id, store_id, lead_days)
LEFT JOIN (FROM prices JOIN days USING (wm_yr_wk) WHERE d_num = 1942) USING (item_id, store_id)
