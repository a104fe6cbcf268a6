SELECT first_day, item_id, store_id, d_num, zero AS forecast
FROM baselines WHERE first_day IN (1858, 1886, 1914)
