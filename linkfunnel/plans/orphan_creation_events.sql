-- needs: events
SELECT c.event_id, c.user_id, c."timestamp", c.institution_name, c.data_provider, c."type", c.source, c.credential_id
FROM created c
WHERE c."type" = 'created' AND NOT EXISTS (
    SELECT 1 FROM selected s
    WHERE s."type" = 'connect' AND s.user_id = c.user_id AND s.institution_name = c.institution_name
      AND s.data_provider = c.data_provider AND s.event_time < c.event_time)
