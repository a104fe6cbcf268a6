WITH weeks AS (
    SELECT item_id, store_id, cat_id, week_seq, sell_price, sum(units) AS units
    FROM open_rows JOIN days USING (d_num)
    GROUP BY ALL HAVING count(sell_price) = 7
)
SELECT w.cat_id, if(w.sell_price = p.sell_price, 'control', 'drop') AS week_type,
       count(*) AS n_weeks, sum(w.units)::BIGINT AS units, sum(p.units)::BIGINT AS previous_units,
       sum(w.units) / nullif(sum(p.units), 0) AS ratio
FROM weeks w
JOIN weeks p ON w.item_id = p.item_id AND w.store_id = p.store_id AND p.week_seq = w.week_seq - 1
WHERE w.sell_price = p.sell_price OR w.sell_price <= 0.95 * p.sell_price
GROUP BY ALL
