SELECT level, child, count(*) AS n_parents, string_agg(parent, ',' ORDER BY parent) AS parents
FROM (
    SELECT 'item' AS level, item_id AS child, dept_id AS parent FROM day_cells
    UNION SELECT 'department', dept_id, cat_id FROM day_cells
    UNION SELECT 'store', store_id, state_id FROM day_cells
)
WHERE child IS NOT NULL AND parent IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
