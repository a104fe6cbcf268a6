SELECT item_id, store_id, n_days, n_demands, adi, cv2, demand_class FROM demand_classes
