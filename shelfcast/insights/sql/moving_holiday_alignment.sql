WITH events AS (
    SELECT d_num, date, unnest(list_distinct([event_name_1, event_name_2])) AS event_name FROM days
)
SELECT e.event_name, count(*) AS n_days, count(*) FILTER (e.d_num > 364) AS n_comparable,
       count(year_ago.d_num) AS n_aligned,
       count(DISTINCT strftime(e.date, '%m-%d')) > 1 AS is_moving
FROM events e
LEFT JOIN events year_ago ON year_ago.event_name = e.event_name AND year_ago.d_num = e.d_num - 364
GROUP BY ALL
