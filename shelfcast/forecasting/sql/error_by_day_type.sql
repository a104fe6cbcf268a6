SELECT model, day_type, n_pairs, abs_error,
       abs_error / nullif(sum(abs_error) OVER (PARTITION BY model), 0) AS abs_share,
       squared / nullif(sum(squared) OVER (PARTITION BY model), 0) AS squared_share
FROM (
    SELECT model,
           CASE WHEN is_sales_spike THEN 'spike' WHEN event_name_1 IS NOT NULL THEN 'event'
                WHEN is_snap THEN 'snap' ELSE 'ordinary' END AS day_type,
           count(*) AS n_pairs, sum(abs(forecast - units)) AS abs_error,
           sum((forecast - units) ** 2) AS squared
    FROM pairs GROUP BY ALL
)
