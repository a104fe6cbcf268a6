WITH fresh AS (
    FROM cells_after_loading
    WHERE _loaded_at > (SELECT coalesce(max(_loaded_at), '-infinity') FROM day_cells)
)
SELECT item_id, store_id, d, units AS sales, week_idx, _batch_id, _loaded_at, 1 AS run_no
FROM day_cells WHERE week_idx NOT IN (SELECT week_idx FROM fresh)
UNION ALL SELECT item_id, store_id, d, units, week_idx, _batch_id, _loaded_at, 2 FROM fresh
