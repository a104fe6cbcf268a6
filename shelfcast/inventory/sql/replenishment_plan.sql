WITH planned AS (
    SELECT item_id, store_id, dept_id, abc_class, coalesce(demand_class, '') AS demand_class
    FROM (SELECT DISTINCT item_id, store_id, dept_id FROM open_rows)
    JOIN revenue_classes USING (item_id, store_id)
    LEFT JOIN demand_classes USING (item_id, store_id)
),
weekly AS (FROM method_blocks JOIN planned USING (item_id, store_id) WHERE lead_days = 7),
skills AS (
    SELECT abc_class, method, is_baseline, if(sum(actual) > 0, round(
        1 - sum(abs(error)) / nullif(round(sum(abs(actual - 7 * coalesce(mean28, 0))), 9), 0), 9),
        NULL) AS skill
    FROM weekly LEFT JOIN window_levels USING (first_day, item_id, store_id)
    GROUP BY abc_class, method, is_baseline
),
own_stocks AS (
    SELECT method, is_baseline, item_id, store_id, count(*) FILTER (actual > 0) AS n_selling,
           list(error ORDER BY error)[(95 * count(*) + 99) // 100] AS own_stock
    FROM weekly GROUP BY method, is_baseline, item_id, store_id
),
pooled_stocks AS (
    SELECT method, is_baseline, dept_id, demand_class,
           list(error ORDER BY error)[(95 * count(*) + 99) // 100] AS pooled_stock
    FROM weekly GROUP BY method, is_baseline, dept_id, demand_class
),
lead_demands AS (
    SELECT method, is_baseline, item_id, store_id, sum(forecast) AS demand
    FROM (
        SELECT model AS method, false AS is_baseline, first_day, item_id, store_id, d_num,
               forecast::DOUBLE AS forecast
        FROM forecast_values
        UNION ALL
        SELECT method, true, first_day, item_id, store_id, d_num, forecast
        FROM baselines
        UNPIVOT (forecast FOR method IN (mean28, seasonal_naive, year_ago, croston_sba))
    )
    WHERE first_day = 1942 AND d_num <= 1948
    GROUP BY ALL HAVING count(*) = 7
),
chosen AS (
    SELECT *, coalesce(n_selling, 0) < 10 AS is_pooled,
           if(is_pooled, pooled_stock, own_stock) AS stock
    FROM lead_demands
    JOIN planned USING (item_id, store_id)
    LEFT JOIN skills USING (abc_class, method, is_baseline)
    LEFT JOIN own_stocks USING (method, is_baseline, item_id, store_id)
    LEFT JOIN pooled_stocks USING (method, is_baseline, dept_id, demand_class)
    QUALIFY row_number() OVER (
        PARTITION BY item_id, store_id ORDER BY skill DESC NULLS LAST, is_baseline DESC, method) = 1
)
SELECT item_id, store_id, abc_class, method, is_baseline, round(demand, 6) AS lead_demand,
       is_pooled, round(stock, 6) AS safety_stock, round(demand + stock, 6) AS reorder_point,
       round(sqrt(2 * greatest(52 * demand, 0) * 5 / (0.25 * sell_price)), 6) AS order_quantity
FROM chosen
LEFT JOIN (FROM prices JOIN days USING (wm_yr_wk) WHERE d_num = 1942) USING (item_id, store_id)
