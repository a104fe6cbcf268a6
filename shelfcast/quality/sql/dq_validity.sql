WITH numbered AS (SELECT *, substr(d, 3)::DOUBLE AS n FROM day_cells),
verdicts (check_no, is_affected) AS (
    SELECT 1, units < 0 FROM numbered
    UNION ALL SELECT 2, units IS NULL FROM numbered
    UNION ALL SELECT 3, n IS NULL FROM numbered
    UNION ALL SELECT 4, n NOT BETWEEN 1 AND 1941 FROM numbered
    UNION ALL SELECT 5, week_idx <> floor((n - 1) / 7) FROM numbered
    UNION ALL SELECT 6, NOT (regexp_full_match(item_id, '(FOODS|HOBBIES|HOUSEHOLD)_[0-9]+_[0-9]{3}')
        AND regexp_full_match(store_id, '(CA|TX|WI)_[0-9]+')
        AND cat_id IN ('FOODS', 'HOBBIES', 'HOUSEHOLD') AND state_id IN ('CA', 'TX', 'WI'))
        FROM (SELECT DISTINCT item_id, dept_id, cat_id, store_id, state_id FROM day_cells)
    UNION ALL SELECT 7, coalesce(sell_price, 0) <= 0 FROM sell_prices
    UNION ALL SELECT 8,
        NOT regexp_full_match(wm_yr_wk::VARCHAR, '1[0-9]{2}(0[1-9]|[1-4][0-9]|5[0-3])')
        FROM sell_prices
    UNION ALL SELECT 9, date <> DATE '2011-01-28' + d_num FROM days
    UNION ALL SELECT 10, NOT starts_with(weekday, strftime(date, '%a')) FROM days
    UNION ALL SELECT 11, NOT list_has_all([0, 1], [snap_ca, snap_tx, snap_wi]) FROM days
    UNION ALL SELECT 12, NOT list_has_all(
        ['Cultural', 'National', 'Religious', 'Sporting'], [event_type_1, event_type_2]) FROM days
    UNION ALL SELECT 13, list_count([event_name_1, event_type_1]) = 1
        OR list_count([event_name_2, event_type_2]) = 1 FROM days
)
SELECT check_no::INT AS check_no, count(*) FILTER (is_affected) AS affected,
       count(verdicts.check_no) AS evaluated,
       ((20000 * affected + evaluated) // nullif(2 * evaluated, 0) * 0.01)::DECIMAL(12, 2) AS pct
FROM range(1, 14) numbers (check_no) LEFT JOIN verdicts USING (check_no)
GROUP BY numbers.check_no
