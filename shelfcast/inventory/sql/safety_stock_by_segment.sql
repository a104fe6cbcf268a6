SELECT model, dept_id, demand_class, service_pct, n_series, n_blocks,
       sorted[(service_pct * n_blocks + 99) // 100]::DECIMAL(24, 3) AS safety_stock
FROM (
    SELECT model, dept_id, demand_class, unnest([90, 95, 98]) AS service_pct,
           count(DISTINCT (item_id, store_id)) AS n_series, count(*) AS n_blocks,
           list(error ORDER BY error) AS sorted
    FROM blocks JOIN demand_classes USING (item_id, store_id)
    WHERE lead_days = 7
    GROUP BY model, dept_id, demand_class
)
