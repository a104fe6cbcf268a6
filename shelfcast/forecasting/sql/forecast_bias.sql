SELECT model, first_day, cat_id, count(*) AS n_pairs, sum(forecast) AS forecast_units,
       sum(units)::BIGINT AS actual_units, sum(forecast - units) / nullif(actual_units, 0) AS bias
FROM pairs
GROUP BY model, first_day, cat_id
