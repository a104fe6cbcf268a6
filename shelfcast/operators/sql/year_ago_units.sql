SELECT a.item_id, a.store_id, a.date_key, a.units,
       if(a.d_num > 364, strftime(a.date - 364, '%Y%m%d')::INT, NULL) AS date_key_ly_364,
       b.units AS units_ly_364
FROM daily a
LEFT JOIN daily b ON a.item_id = b.item_id AND a.store_id = b.store_id AND b.date = a.date - 364
