SELECT store_id, date, units, n_series FROM store_days
