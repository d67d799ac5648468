-- needs: events
SELECT credential_id, count(*) AS rows, count(DISTINCT event_id) AS distinct_events, count(DISTINCT event_time) AS times,
       min(event_time) AS first_created_at, max(event_time) AS last_created_at
FROM created WHERE credential_id IS NOT NULL GROUP BY credential_id HAVING count(*) >= 2
