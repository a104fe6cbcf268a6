SELECT model, first_day, count(*) AS n_series, count(*) FILTER (units = 0) AS n_undefined,
       avg(abs_error / nullif(units, 0)) AS mean_wape,
       count(*) FILTER (units > 0 AND abs_error > units) AS n_worse_than_zero
FROM (
    SELECT model, first_day, item_id, store_id, sum(abs(forecast - units)) AS abs_error,
           sum(units)::BIGINT AS units
    FROM pairs GROUP BY ALL
)
GROUP BY ALL
