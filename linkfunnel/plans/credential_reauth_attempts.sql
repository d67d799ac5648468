-- needs: events
SELECT s.event_id, s.user_id, s."timestamp", s.institution_name, s.data_provider, s."type", s.source, s.credential_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM created c WHERE c.credential_id = s.credential_id) THEN 1 ELSE 0 END AS INTEGER) AS credential_known,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM created c WHERE c.credential_id = s.credential_id AND c.event_time > s.event_time)
                 THEN 1 ELSE 0 END AS INTEGER) AS created_after
FROM selected s WHERE s.credential_id IS NOT NULL
