SELECT item_id, store_id, last_sale_date, run_length, local_rate,
       conservative AS is_suspected_stockout
FROM runs
JOIN (
    SELECT item_id, store_id, max(date) AS last_sale_date FROM active WHERE units > 0 GROUP BY ALL
) USING (item_id, store_id)
WHERE run_start_date > last_sale_date AND run_length >= 7
