SELECT item_id, store_id, date, units,
       median(units) OVER earlier AS prior_median, count(*) OVER earlier AS prior_days
FROM daily
WHERE units > 0
WINDOW earlier AS (
    PARTITION BY item_id, store_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY units >= 20 AND units > 10 * prior_median
