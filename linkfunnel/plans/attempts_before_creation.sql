-- needs: events
WITH c AS (SELECT row_number() OVER () AS rid, * FROM created)
SELECT c.event_id, c.user_id, c."timestamp", c.institution_name, c.data_provider, c."type", c.source, c.credential_id,
       count(s.user_id) AS attempts, min(s.event_time) AS first_attempt_at, max(s.event_time) AS last_attempt_at
FROM c LEFT JOIN selected s
  ON s.user_id = c.user_id AND s.institution_name = c.institution_name AND s.data_provider = c.data_provider
 AND s.event_time < c.event_time
GROUP BY c.rid, c.event_id, c.user_id, c."timestamp", c.institution_name, c.data_provider, c."type", c.source, c.credential_id
