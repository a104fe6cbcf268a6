SELECT store_id, item_id, wm_yr_wk, sell_price, median_price,
       sell_price > 5 * median_price OR sell_price < 0.2 * median_price AS is_extreme,
       sell_price = 0.01 AS is_one_cent
FROM prices JOIN launches USING (store_id, item_id)
WHERE is_extreme OR is_one_cent
