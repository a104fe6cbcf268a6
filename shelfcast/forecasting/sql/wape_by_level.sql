SELECT model, first_day, level, sum(abs(error)) AS abs_error, sum(units)::BIGINT AS actual_units,
       abs_error / nullif(actual_units, 0) AS wape
FROM (
    SELECT model, first_day, level, member, d_num, sum(forecast - units) AS error,
           sum(units) AS units
    FROM (
        SELECT *, unnest(['series', 'department', 'store', 'total']) AS level,
               unnest([item_id || ' ' || store_id, dept_id, store_id, 'ALL']) AS member
        FROM pairs
    )
    GROUP BY ALL
)
GROUP BY model, first_day, level
