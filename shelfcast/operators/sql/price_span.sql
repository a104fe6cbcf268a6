SELECT store_id, item_id, launch_date, first_seq, last_seq, n_weeks, n_gap_weeks FROM price_spans
