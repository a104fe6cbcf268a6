SELECT item_id, store_id, revenue, revenue_rank, cumulative_share, abc_class FROM revenue_classes
