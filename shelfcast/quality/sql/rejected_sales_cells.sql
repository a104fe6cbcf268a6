SELECT _source_file, _source_row, d, item_id, store_id, units,
       CASE WHEN NOT is_sound THEN 'bad_codes'
            WHEN d NOT IN (SELECT d FROM days WHERE d_num <= 1941) THEN 'unknown_day'
            WHEN units < 0 THEN 'negative'
            ELSE 'superseded' END AS reason
FROM day_cells ANTI JOIN daily USING (_source_file, _source_row, d)
