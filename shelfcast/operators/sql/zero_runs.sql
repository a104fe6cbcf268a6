SELECT item_id, store_id, run_start_date, run_end_date, run_length, local_rate,
       hist_mean, hist_var, nb_k
FROM runs
