SELECT store_id, count(DISTINCT item_id) AS n_items,
       (SELECT count(DISTINCT item_id) FROM daily) - count(DISTINCT item_id) AS missing_items
FROM daily
GROUP BY store_id
