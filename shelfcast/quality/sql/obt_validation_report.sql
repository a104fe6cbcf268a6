WITH wide AS (
    SELECT item_id, store_id, date, f.state_id, i.dept_id, i.cat_id, s.state_id AS store_state
    FROM uncleaned_fact f
    LEFT JOIN uncleaned_items i USING (item_id)
    LEFT JOIN uncleaned_stores s USING (store_id)
)
SELECT *, n_obt = n_fact AND greatest(
    duplicate_keys, null_dept_id, null_cat_id, null_store_state, null_is_snap, state_mismatch) = 0
    AS passed
FROM (
    SELECT (SELECT count(*) FROM uncleaned_fact) AS n_fact, count(*) AS n_obt,
           (SELECT count(*) FROM (
               SELECT 1 FROM wide GROUP BY item_id, store_id, date HAVING count(*) > 1
           )) AS duplicate_keys,
           count(*) - count(dept_id) AS null_dept_id, count(*) - count(cat_id) AS null_cat_id,
           count(*) - count(store_state) AS null_store_state,
           count(*) - count(*) FILTER (state_id IN ('CA', 'TX', 'WI')) AS null_is_snap,
           count(*) FILTER (state_id <> store_state) AS state_mismatch
    FROM wide
)
