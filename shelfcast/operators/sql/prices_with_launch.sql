SELECT store_id, item_id, wm_yr_wk, sell_price, launch_wm_yr_wk
FROM prices JOIN launches USING (store_id, item_id)
