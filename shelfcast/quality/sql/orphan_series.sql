SELECT 'sales_only' AS side, item_id, store_id, count(*) AS n_rows
FROM day_cells ANTI JOIN sell_prices USING (item_id, store_id) GROUP BY ALL
UNION ALL SELECT 'prices_only', item_id, store_id, count(*)
FROM sell_prices ANTI JOIN day_cells USING (item_id, store_id) GROUP BY ALL
