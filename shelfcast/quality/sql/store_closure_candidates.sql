SELECT store_id, date, units, rolling_median, 10 * units < rolling_median AS is_closure,
       EXISTS (FROM store_closures c WHERE c.store_id = m.store_id AND c.date = m.date) AS is_listed
FROM store_medians m
WHERE 2 * units < rolling_median AND NOT is_christmas
