SELECT week_idx, batch_id, n_files, n_lines, count(DISTINCT d) AS n_days, count(d) AS n_cells,
       coalesce(sum(units), 0)::BIGINT AS units
FROM (
    SELECT week_idx, _batch_id AS batch_id, count(DISTINCT _source_file) AS n_files,
           count(*) AS n_lines
    FROM sales_raw GROUP BY ALL
)
LEFT JOIN day_cells USING (week_idx)
GROUP BY ALL
