SELECT item_id, store_id, date, units, median_nonzero FROM enriched WHERE is_sales_spike
