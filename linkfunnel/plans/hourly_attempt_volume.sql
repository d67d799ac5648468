-- needs: stacked
SELECT table_name, date_trunc('hour', event_time) AS hour, count(*) AS rows,
       count(DISTINCT event_id) AS distinct_events, count(DISTINCT user_id) AS users
FROM stacked WHERE event_time IS NOT NULL GROUP BY ALL
