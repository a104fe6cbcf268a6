SELECT coalesce(r.week_idx, l.week_idx) AS week_idx,
       coalesce(r._source_file, l.source_file) AS source_file, raw_rows, logged_rows,
       CASE WHEN logged_rows IS NULL THEN 'not_logged' WHEN raw_rows IS NULL THEN 'not_loaded'
            ELSE 'count_differs' END AS problem
FROM (SELECT week_idx, _source_file, count(*) AS raw_rows FROM sales_raw GROUP BY ALL) r
FULL JOIN (
    SELECT week_idx, source_file, sum(rows_loaded)::BIGINT AS logged_rows
    FROM last_loads GROUP BY ALL
) l ON r.week_idx = l.week_idx AND r._source_file = l.source_file
WHERE raw_rows IS DISTINCT FROM logged_rows
