-- needs: events
WITH a AS (
    SELECT user_id, event_time, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev, institution_name
    FROM selected WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
b AS (
    SELECT *, CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session FROM a
),
c AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM b
),
s AS (
    SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS started_at, max(event_time) AS ended_at,
           count(*) AS attempts, count(DISTINCT institution_name) AS institutions
    FROM c GROUP BY 1, 2
)
SELECT s.*, CAST(CASE WHEN EXISTS (
           SELECT 1 FROM created x WHERE x.user_id = s.user_id AND x.event_time > s.started_at
             AND x.event_time <= s.ended_at + INTERVAL 30 MINUTE) THEN 1 ELSE 0 END AS INTEGER) AS created
FROM s
