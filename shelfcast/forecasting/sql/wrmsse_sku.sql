SELECT model, first_day, count(scale) AS n_series,
       sum(weight * sqrt(mse / scale)) / nullif(sum(weight), 0) AS wrmsse
FROM (
    SELECT model, first_day, item_id, store_id, avg((forecast - units) ** 2) AS mse
    FROM pairs GROUP BY ALL
)
LEFT JOIN scales USING (first_day, item_id, store_id)
GROUP BY ALL
