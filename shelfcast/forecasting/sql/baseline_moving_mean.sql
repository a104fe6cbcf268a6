SELECT unnest(['mean28', 'mean30']) AS method, first_day, item_id, store_id, d_num,
       unnest([mean28, mean30]) AS forecast
FROM baselines WHERE first_day IN (1858, 1886, 1914)
