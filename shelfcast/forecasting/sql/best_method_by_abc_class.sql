SELECT *, coalesce(skill > 0 AND row_number() OVER (
    PARTITION BY abc_class ORDER BY round(skill, 12) DESC NULLS LAST, model) = 1, false)
    AS is_recommended
FROM (
    SELECT abc_class, model, count(*) AS n_blocks,
           sum(abs(error)) / nullif(sum(actual), 0)::DOUBLE AS model_wape,
           sum(abs(actual - 7 * coalesce(mean28, 0))) / nullif(sum(actual), 0) AS baseline_wape,
           1 - model_wape / nullif(baseline_wape, 0) AS skill
    FROM blocks
    JOIN revenue_classes USING (item_id, store_id)
    LEFT JOIN window_levels USING (first_day, item_id, store_id)
    WHERE lead_days = 7
    GROUP BY abc_class, model
)
