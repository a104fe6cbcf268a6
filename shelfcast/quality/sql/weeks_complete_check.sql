SELECT week_idx, n_lines * least(7, 1941 - 7 * week_idx) AS expected_rows, actual_rows
FROM (SELECT week_idx, count(*) AS n_lines FROM sales_raw GROUP BY ALL)
LEFT JOIN (SELECT week_idx, count(*) AS actual_rows FROM day_cells GROUP BY ALL) USING (week_idx)
WHERE actual_rows IS DISTINCT FROM expected_rows
