WITH costs AS (SELECT *, 0.25 * greatest(stock, 0) * price AS cost FROM holdout_stocks)
SELECT own.method, own.is_baseline, lead_days, service_pct, count(*) AS n_series,
       sum(own.n_served) / sum(len(own.holdout)) AS service_level,
       sum(greatest(own.stock, 0)) AS held_units,
       sum(greatest(own.stock, 0) * own.price) AS held_value,
       sum(own.cost) AS yearly_cost,
       if(sum(mean28.cost) >= 0.000001,
          sum(own.cost) FILTER (mean28.cost IS NOT NULL) / sum(mean28.cost), NULL) AS cost_vs_mean28
FROM costs own
LEFT JOIN (FROM costs WHERE is_baseline AND method = 'mean28') mean28
    USING (item_id, store_id, lead_days, service_pct)
GROUP BY ALL
