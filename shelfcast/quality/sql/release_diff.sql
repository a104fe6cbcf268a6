WITH earlier AS (
    SELECT item_id, store_id, d_num::INT AS d_num, max(value) AS earlier_units
    FROM (
        SELECT item_id, store_id, unnest(units) AS value, generate_subscripts(units, 1) AS d_num
        FROM earlier_release WHERE item_id IS NOT NULL AND store_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT item_id, store_id, d_num, earlier_units, units AS current_units,
       CASE WHEN units IS NULL THEN 'only_earlier' WHEN earlier_units IS NULL THEN 'only_current'
            ELSE 'changed' END AS kind
FROM earlier FULL JOIN daily USING (item_id, store_id, d_num)
WHERE d_num <= 1913 AND earlier_units IS DISTINCT FROM units
