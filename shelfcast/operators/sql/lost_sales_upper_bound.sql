SELECT store_id, rule, coalesce(sum(local_rate * run_length), 0) AS lost_units, sold_units,
       lost_units / nullif(sold_units, 0) AS lost_share
FROM (
    SELECT store_id, sum(units)::BIGINT AS sold_units, unnest(['conservative', 'nb']) AS rule
    FROM daily GROUP BY store_id
)
LEFT JOIN runs_by_rule USING (store_id, rule)
GROUP BY store_id, rule, sold_units
