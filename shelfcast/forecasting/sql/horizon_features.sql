SELECT s.item_id, s.store_id, s.d_num, s.dept_id, s.state_id, c.date, c.wday,
       c.event_name_1, c.event_type_1,
       CASE s.state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx ELSE snap_wi END = 1
           AS is_snap,
       sell_price, year_ago.units AS units_ly_364
FROM (
    SELECT *, unnest(range(1942, 1970))::INT AS d_num
    FROM (SELECT DISTINCT item_id, store_id, dept_id, state_id FROM daily)
) s
JOIN days c USING (d_num)
LEFT JOIN prices USING (item_id, store_id, wm_yr_wk)
LEFT JOIN daily year_ago
  ON year_ago.item_id = s.item_id AND year_ago.store_id = s.store_id
 AND year_ago.d_num = s.d_num - 364
