-- needs: stacked
SELECT table_name, strftime(event_time, '%Y-%m') AS month_of_event, count(*) AS rows, count(DISTINCT event_id) AS distinct_events
FROM stacked WHERE event_time IS NOT NULL AND strftime(event_time, '%Y-%m') <> '2024-08' GROUP BY ALL
