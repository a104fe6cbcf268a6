SELECT week_idx, batch_id, loaded_at, sum(rows_loaded)::BIGINT AS rows_loaded, count(*) AS n_files,
       n_batches
FROM last_loads
JOIN (SELECT week_idx, count(DISTINCT batch_id) AS n_batches FROM successes GROUP BY ALL)
USING (week_idx)
GROUP BY ALL
