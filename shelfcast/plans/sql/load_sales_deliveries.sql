SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, units, week_idx,
       _source_file, _source_row, _batch_id, _loaded_at
FROM cells_after_loading
