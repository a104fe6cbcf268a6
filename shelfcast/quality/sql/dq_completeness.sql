WITH weeks AS (
    SELECT week_idx, count(DISTINCT d) AS n_days, count(*) AS n_cells,
           least(7, 1941 - 7 * week_idx) AS due_days,
           (SELECT count(DISTINCT (item_id, store_id)) FROM lines WHERE is_sound) AS n_series
    FROM day_cells GROUP BY week_idx
),
launched AS (FROM enriched WHERE launch_wm_yr_wk IS NOT NULL),
counts (check_no, affected, evaluated) AS (
    SELECT 1, coalesce(max(week_idx) + 1 - count(*), 0), coalesce(max(week_idx) + 1, 0) FROM weeks
    UNION ALL SELECT 2, count(*) FILTER (n_days <> due_days OR n_cells <> due_days * n_series),
        count(*) FROM weeks
    UNION ALL SELECT 3, count(*) FILTER (stored IS DISTINCT FROM logged), count(*)
        FROM (SELECT week_idx, count(*) AS stored FROM sales_raw GROUP BY ALL)
        LEFT JOIN (SELECT week_idx, sum(rows_loaded) AS logged FROM last_loads GROUP BY ALL)
        USING (week_idx)
    UNION ALL SELECT 4, count(*) FILTER (n <> (SELECT count(DISTINCT d) FROM day_cells)), count(*)
        FROM (SELECT count(*) AS n FROM day_cells GROUP BY item_id, store_id)
    UNION ALL SELECT 5, max(d_num) - count(DISTINCT d_num), max(d_num) FROM days
    UNION ALL SELECT 6, count(*) FILTER (is_pre_launch), count(*) FROM launched
    UNION ALL SELECT 7, count(*) FILTER (is_pre_launch), count(*) FILTER (units = 0) FROM launched
    UNION ALL SELECT 8, count(*) FILTER (units > 0), count(*) FROM launched WHERE is_pre_launch
    UNION ALL SELECT 9, count(*) - count(sell_price), count(*) FROM launched WHERE NOT is_pre_launch
    UNION ALL SELECT 10, count(*) FILTER (units > 0 AND sell_price IS NULL), count(*) FROM launched
    UNION ALL SELECT 11, count(*) FILTER (n_gap_weeks > 0), count(*) FROM price_spans
    UNION ALL SELECT 12, count(*) - count(event_name_1), count(*) FROM calendar
)
SELECT *, ((20000 * affected + evaluated) // nullif(2 * evaluated, 0) * 0.01)::DECIMAL(12, 2) AS pct
FROM counts
