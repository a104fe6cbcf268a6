SELECT as_of, last_loaded_at,
       floor((epoch_us(as_of) - epoch_us(last_loaded_at)) / 1e6)::BIGINT AS age_seconds,
       coalesce(age_seconds > 691200, true) AS is_stale
FROM (
    SELECT unnest([TIMESTAMP '2026-10-10', TIMESTAMP '2026-10-12']) AS as_of,
           max(_loaded_at) AS last_loaded_at
    FROM sales_raw
)
