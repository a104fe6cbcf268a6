WITH codes AS (SELECT DISTINCT id, item_id, dept_id, cat_id, store_id, state_id FROM day_cells),
priced AS (SELECT DISTINCT item_id, store_id FROM sell_prices),
verdicts (check_no, is_affected) AS (
    SELECT 1, id <> item_id || '_' || store_id || '_evaluation' FROM codes
    UNION ALL SELECT 2, NOT (starts_with(item_id, dept_id || '_')
        AND starts_with(dept_id, cat_id || '_') AND starts_with(store_id, state_id || '_'))
        FROM codes
    UNION ALL SELECT 3, count(DISTINCT dept_id) > 1
        FROM codes WHERE item_id IS NOT NULL GROUP BY item_id
    UNION ALL SELECT 4, count(DISTINCT cat_id) > 1
        FROM codes WHERE dept_id IS NOT NULL GROUP BY dept_id
    UNION ALL SELECT 5, count(DISTINCT state_id) > 1
        FROM codes WHERE store_id IS NOT NULL GROUP BY store_id
    UNION ALL SELECT 6, count(DISTINCT item_id) < (SELECT count(DISTINCT item_id) FROM codes)
        FROM codes WHERE store_id IS NOT NULL GROUP BY store_id
    UNION ALL SELECT 7,
        NOT EXISTS (FROM priced p WHERE p.item_id = c.item_id AND p.store_id = c.store_id)
        FROM codes c
    UNION ALL SELECT 8,
        NOT EXISTS (FROM codes c WHERE p.item_id = c.item_id AND p.store_id = c.store_id)
        FROM priced p
)
SELECT check_no::INT AS check_no, count(*) FILTER (is_affected) AS affected,
       count(verdicts.check_no) AS evaluated,
       ((20000 * affected + evaluated) // nullif(2 * evaluated, 0) * 0.01)::DECIMAL(12, 2) AS pct
FROM range(1, 9) numbers (check_no) LEFT JOIN verdicts USING (check_no)
GROUP BY numbers.check_no
