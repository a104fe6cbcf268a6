SELECT event_name, cat_id, count(*) AS event_rows, avg(units) AS event_mean, control_mean,
       event_mean / nullif(control_mean, 0) - 1 AS lift
FROM (SELECT *, unnest(list_distinct([event_name_1, event_name_2])) AS event_name FROM open_rows)
LEFT JOIN (
    SELECT cat_id, avg(units) AS control_mean
    FROM open_rows WHERE event_name_1 IS NULL AND event_name_2 IS NULL GROUP BY ALL
) USING (cat_id)
GROUP BY event_name, cat_id, control_mean
