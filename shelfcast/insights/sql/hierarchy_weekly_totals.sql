SELECT level, member, wm_yr_wk, sum(units)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue,
       count(DISTINCT (item_id, store_id)) FILTER (units > 0) AS selling_series
FROM (
    SELECT *, unnest(['total', 'state', 'store', 'category', 'department']) AS level,
           unnest(['ALL', state_id, store_id, cat_id, dept_id]) AS member
    FROM enriched
)
GROUP BY ALL
