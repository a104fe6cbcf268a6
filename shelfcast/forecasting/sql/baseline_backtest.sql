WITH tested AS (SELECT *, forecast - units AS error FROM baseline_pairs WHERE first_day >= 1858),
by_series AS (
    SELECT method, first_day, item_id, store_id, sum(abs(error)) AS abs_error, sum(error) AS error,
           avg(error ** 2) AS mse, sum(units) AS units
    FROM tested GROUP BY ALL
),
scores AS (
    SELECT method, avg(abs_error / nullif(units, 0)) AS wape_series_mean,
           sum(abs_error) / nullif(sum(units), 0) AS wape_sku_day,
           sum(weight * sqrt(mse / scale)) / nullif(sum(weight), 0) AS wrmsse,
           sum(error) / nullif(sum(units), 0) AS bias
    FROM by_series LEFT JOIN scales USING (first_day, item_id, store_id)
    GROUP BY method, first_day
    UNION ALL BY NAME
    SELECT method, sum(abs(error)) / nullif(sum(units), 0) AS wape_sku_7d,
           sum(abs(error)) FILTER (abc_class = 'A') / nullif(sum(units) FILTER (abc_class = 'A'), 0)
               AS wape_class_a_7d
    FROM (
        SELECT method, first_day, item_id, store_id, (d_num - first_day) // 7,
               sum(error) AS error, sum(units) AS units
        FROM tested GROUP BY ALL HAVING count(*) = 7
    ) JOIN revenue_classes USING (item_id, store_id)
    GROUP BY method, first_day
    UNION ALL BY NAME
    SELECT method, sum(abs(error)) / nullif(sum(units), 0) AS wape_dept_day
    FROM (
        SELECT method, first_day, dept_id, d_num, sum(error) AS error, sum(units) AS units
        FROM tested GROUP BY ALL
    ) GROUP BY method, first_day
    UNION ALL BY NAME
    SELECT method, sum(abs(error)) / nullif(sum(units), 0) AS wape_total_day
    FROM (
        SELECT method, first_day, d_num, sum(error) AS error, sum(units) AS units
        FROM tested GROUP BY ALL
    ) GROUP BY method, first_day
)
SELECT method, avg(wape_series_mean) AS wape_series_mean, avg(wape_sku_day) AS wape_sku_day,
       avg(wape_sku_7d) AS wape_sku_7d, avg(wape_class_a_7d) AS wape_class_a_7d,
       avg(wape_dept_day) AS wape_dept_day, avg(wape_total_day) AS wape_total_day,
       avg(wrmsse) AS wrmsse, avg(bias) AS bias
FROM (
    SELECT unnest(['zero', 'mean28', 'mean30', 'seasonal_naive', 'year_ago', 'croston_sba'])
        AS method
) LEFT JOIN scores USING (method)
GROUP BY method
