SELECT *, flagged_days / nullif(active_days, 0) AS day_share,
       flagged_series / nullif(n_series, 0) AS series_share
FROM (
    SELECT rule, coalesce(sum(run_length), 0)::BIGINT AS flagged_days,
           count(run_length) AS flagged_runs,
           count(DISTINCT item_id || ' ' || store_id) AS flagged_series,
           (SELECT count(*) FROM active) AS active_days,
           (SELECT count(*) FROM typical_sales) AS n_series
    FROM rules LEFT JOIN runs_by_rule USING (rule)
    GROUP BY rule
)
