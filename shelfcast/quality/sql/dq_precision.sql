WITH shut_days AS (FROM chain_medians WHERE 10 * units < rolling_median),
counts (check_no, affected, evaluated, detail) AS (
    SELECT 1, count(*), (SELECT count(*) FROM chain_days),
        string_agg(date || ' (' || units || ' u)', ', ' ORDER BY date) FROM shut_days
    UNION ALL SELECT 2, count(*) FILTER (NOT is_christmas), count(*), NULL FROM shut_days
    UNION ALL SELECT 3, count(*), (SELECT count(*) FROM store_days),
        string_agg(store_id || ' ' || date || ' (' || units || ' u)', ', ' ORDER BY date, store_id)
        FROM store_medians WHERE 10 * units < rolling_median AND NOT is_christmas
    UNION ALL SELECT 4, count(*) FILTER (2 * units < rolling_median AND NOT is_christmas), count(*),
        NULL FROM store_medians
    UNION ALL SELECT 5, count(DISTINCT (item_id, store_id)) FILTER (is_sales_spike),
        count(DISTINCT (item_id, store_id)), NULL FROM enriched
    UNION ALL SELECT 6, count(*) FILTER (is_sales_spike), count(*), NULL FROM enriched
    UNION ALL SELECT 7,
        count(*) FILTER (sell_price NOT BETWEEN 0.2 * median_price AND 5 * median_price), count(*),
        NULL FROM prices JOIN launches USING (store_id, item_id)
    UNION ALL SELECT 8, count(*) FILTER (sell_price = 0.01), count(*), NULL FROM prices
    UNION ALL SELECT 9, count(*) FILTER (right(sell_price::VARCHAR, 1) IN ('2', '3', '4', '6')),
        count(*), NULL FROM prices
)
SELECT check_no, affected, evaluated,
       ((20000 * affected + evaluated) // nullif(2 * evaluated, 0) * 0.01)::DECIMAL(12, 2) AS pct,
       detail
FROM counts
