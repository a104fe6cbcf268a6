SELECT item_id, store_id, count(*) AS n_days,
       (SELECT count(DISTINCT date) FROM daily) - count(*) AS missing_days,
       count(*) FILTER (units = 0) AS zero_days, sum(units)::BIGINT AS total_units,
       max(units) AS max_units, median(units) FILTER (units > 0) AS median_nonzero,
       min(date) FILTER (units > 0) AS first_sale_date,
       max(date) FILTER (units > 0) AS last_sale_date
FROM daily
GROUP BY item_id, store_id
