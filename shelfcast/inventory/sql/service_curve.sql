SELECT method, is_baseline, lead_days, service_pct, count(*) AS n_series,
       sum(n_served) / sum(len(holdout)) AS service_level,
       sum(stock) AS stock_units, sum(stock * price) AS stock_value
FROM holdout_stocks GROUP BY ALL
