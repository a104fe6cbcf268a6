WITH loads AS (SELECT DISTINCT week_idx, _loaded_at FROM sales_raw),
moments AS (
    SELECT DISTINCT _loaded_at AS as_of, if(
        _loaded_at < TIMESTAMP '2021-06-12', -1,
        least(277, (epoch_us(_loaded_at) - epoch_us(TIMESTAMP '2021-06-12')) // 604800000000)
    ) AS due_week
    FROM loads
)
SELECT as_of, due_week, count(DISTINCT week_idx) AS weeks_loaded,
       weeks_loaded = due_week + 1 AS is_current
FROM moments LEFT JOIN loads ON _loaded_at <= as_of AND week_idx <= due_week
GROUP BY as_of, due_week
