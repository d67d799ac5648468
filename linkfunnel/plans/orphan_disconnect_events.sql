-- needs: events
SELECT d.event_id, d.user_id, d."timestamp", d.institution_name, d.data_provider, d."type", d.source, d.credential_id
FROM disconnected d
WHERE d."type" = 'disconnected' AND NOT EXISTS (
    SELECT 1 FROM created c
    WHERE c."type" = 'created' AND c.credential_id = d.credential_id AND c.event_time < d.event_time)
