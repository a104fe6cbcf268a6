SELECT state_id, cat_id, count(*) FILTER (is_snap) AS snap_rows,
       count(*) FILTER (NOT is_snap) AS other_rows, avg(units) FILTER (is_snap) AS snap_mean,
       avg(units) FILTER (NOT is_snap) AS other_mean, snap_mean / nullif(other_mean, 0) - 1 AS lift
FROM open_rows
GROUP BY state_id, cat_id
