SELECT item_id, store_id, date, units, days_56, units_56::BIGINT AS units_56, days_hist,
       units_hist::BIGINT AS units_hist, units_sq_hist::BIGINT AS units_sq_hist
FROM active_history
