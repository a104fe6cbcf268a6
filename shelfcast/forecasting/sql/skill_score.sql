SELECT model, first_day, baseline, count(*) AS n_pairs,
       sum(abs(forecast - units))::DOUBLE AS model_error,
       sum(abs(coalesce(simple, 0) - units)) AS baseline_error,
       1 - model_error / nullif(baseline_error, 0) AS skill
FROM (
    SELECT model, first_day, forecast, units, unnest(['mean28', 'seasonal_naive']) AS baseline,
           unnest([mean28, seasonal_naive]) AS simple
    FROM pairs LEFT JOIN baselines USING (first_day, item_id, store_id, d_num)
)
GROUP BY model, first_day, baseline
