WITH tested AS (
    SELECT model, b.first_day, lead_days, b.error,
           list(earlier.error ORDER BY earlier.error) AS sorted, unnest([90, 95, 98]) AS service_pct
    FROM blocks b JOIN blocks earlier USING (model, item_id, store_id, lead_days)
    WHERE earlier.first_day <= b.first_day - 28
    GROUP BY model, item_id, store_id, lead_days, b.first_day, b.block_no, b.error
)
SELECT model, first_day, lead_days, service_pct, count(*) AS n_blocks,
       count(*) FILTER (error <= sorted[(service_pct * len(sorted) + 99) // 100]) AS n_served,
       n_served / n_blocks AS service_level
FROM tested
GROUP BY model, first_day, lead_days, service_pct
