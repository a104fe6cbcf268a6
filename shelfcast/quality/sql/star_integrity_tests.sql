WITH snap AS (SELECT date, unnest(['CA', 'TX', 'WI']) AS state_id FROM calendar)
SELECT test, failures, failures = 0 AS passed
FROM (
    SELECT 'item_unique' AS test, count(*) AS failures
        FROM (SELECT 1 FROM uncleaned_items GROUP BY item_id HAVING count(item_id) > 1)
    UNION ALL SELECT 'store_unique', count(*)
        FROM (SELECT 1 FROM uncleaned_stores GROUP BY store_id HAVING count(store_id) > 1)
    UNION ALL SELECT 'dates_contiguous', max(date) - min(date) + 1 - count(*) FROM calendar
    UNION ALL SELECT 'date_state_complete', count(*)
        FROM (
            SELECT date, unnest((SELECT list(DISTINCT state_id) FROM uncleaned_stores)) AS state_id
            FROM calendar
        ) ANTI JOIN snap USING (date, state_id)
    UNION ALL SELECT 'horizon_empty', count(DISTINCT date) FROM uncleaned_fact WHERE d_num > 1941
    UNION ALL SELECT 'snap_reference', count(*)
        FROM (SELECT DISTINCT date, state_id FROM uncleaned_fact)
        ANTI JOIN snap USING (date, state_id)
    UNION ALL SELECT 'store_state', count(DISTINCT (store_id, f.state_id, s.state_id))
        FROM uncleaned_fact f JOIN uncleaned_stores s USING (store_id)
        WHERE f.state_id <> s.state_id
)
