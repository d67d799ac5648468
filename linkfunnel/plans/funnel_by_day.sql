-- needs: stacked
SELECT CAST(event_time AS DATE) AS event_date,
       count(DISTINCT event_id) FILTER (WHERE table_name = 'selected') AS attempts,
       count(DISTINCT event_id) FILTER (WHERE table_name = 'created') AS creations,
       count(DISTINCT event_id) FILTER (WHERE table_name = 'disconnected') AS drops,
       count(DISTINCT user_id) FILTER (WHERE table_name = 'selected') AS attempt_users,
       count(DISTINCT user_id) FILTER (WHERE table_name = 'created') AS creating_users
FROM stacked WHERE event_time IS NOT NULL GROUP BY 1
