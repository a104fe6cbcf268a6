SELECT week_idx, d, _batch_id AS batch_id, count(*) AS n_cells, sum(units)::BIGINT AS units
FROM delivered_cells
GROUP BY ALL
