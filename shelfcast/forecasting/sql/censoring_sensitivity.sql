WITH ruled AS (
    SELECT model, forecast, units, local_rate, unnest(['conservative', 'nb']) AS rule,
           unnest([conservative, nb]) AS is_flagged
    FROM pairs LEFT JOIN stockout_days USING (item_id, store_id, date)
),
treated AS (
    SELECT *, unnest(['included', 'excluded', 'imputed']) AS treatment,
           unnest([units, if(is_flagged, NULL, units), if(is_flagged, local_rate, units)]) AS actual
    FROM ruled
)
SELECT model, rule, treatment, count(actual) AS n_pairs,
       sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS wape,
       sum(forecast - actual) / nullif(sum(actual), 0) AS bias
FROM treated
GROUP BY ALL
