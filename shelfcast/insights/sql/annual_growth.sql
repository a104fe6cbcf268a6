WITH years AS (
    SELECT member AS store_id, year, count(DISTINCT date) AS n_days, sum(units)::BIGINT AS units,
           count(DISTINCT (item_id, store_id)) FILTER (units > 0) AS active_series,
           sum(units) / n_days AS daily_mean
    FROM (SELECT *, unnest([store_id, 'ALL']) AS member FROM daily)
    GROUP BY member, year
)
SELECT y.*, y.daily_mean / nullif(previous.daily_mean, 0) AS growth_factor
FROM years y
LEFT JOIN years previous ON previous.store_id = y.store_id AND previous.year = y.year - 1
