-- All three parsed tables in one relation with table_name.
-- needs: events
stacked AS (
    SELECT 'selected' AS table_name, event_id, user_id, "timestamp", institution_name, data_provider, "type", source, credential_id, event_time FROM selected
    UNION ALL
    SELECT 'created', event_id, user_id, "timestamp", institution_name, data_provider, "type", source, credential_id, event_time FROM created
    UNION ALL
    SELECT 'disconnected', event_id, user_id, "timestamp", institution_name, data_provider, "type", source, credential_id, event_time FROM disconnected
)
