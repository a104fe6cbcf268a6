SELECT model, first_day, lead_days, count(*) AS n_blocks, sum(abs(error)) AS abs_error,
       sum(actual)::BIGINT AS actual_units, abs_error / nullif(actual_units, 0) AS wape
FROM blocks
GROUP BY model, first_day, lead_days
