WITH headers AS (
    SELECT source_file, week_idx, [lower(name) FOR name IN fields] AS names,
           ['id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id']
           || ['d_' || n FOR n IN generate_series(7 * week_idx + 1, least(7 * week_idx + 7, 1941))]
           AS expected
    FROM split_lines WHERE line_no = 0
)
SELECT source_file, h.week_idx,
       coalesce(array_to_string([n FOR n IN expected IF n NOT IN names], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN expected], ','), '') AS extra_columns,
       [n FOR n IN names IF n IN expected] <> [n FOR n IN expected IF n IN names] AS is_reordered,
       count(*) FILTER (line_no <> 0) AS n_lines,
       count(*) FILTER (len(fields) < len(names)) AS short_lines,
       count(*) FILTER (len(fields) > len(names)) AS long_lines
FROM headers h JOIN split_lines USING (source_file)
GROUP BY source_file, h.week_idx, names, expected
