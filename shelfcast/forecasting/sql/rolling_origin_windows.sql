WITH opened AS (
    SELECT d_num, units, min(d_num) OVER (PARTITION BY item_id, store_id) AS first_open
    FROM open_rows
)
SELECT w.d_num AS first_day, w.date AS first_date, w.date + 27 AS last_date,
       w.d_num = 1914 AS is_holdout, count(*) FILTER (o.d_num = first_open) AS n_series,
       count(*) FILTER (o.d_num < w.d_num) AS train_rows,
       count(*) FILTER (o.d_num - w.d_num BETWEEN 0 AND 27) AS test_rows,
       coalesce(sum(units) FILTER (o.d_num - w.d_num BETWEEN 0 AND 27), 0)::BIGINT AS test_units
FROM days w LEFT JOIN opened o ON first_open < w.d_num
WHERE w.d_num BETWEEN 731 AND 1914 AND (1914 - w.d_num) % 28 = 0
GROUP BY w.d_num, w.date
