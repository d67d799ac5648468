-- needs: stacked
SELECT DISTINCT table_name, event_id, user_id, "timestamp", institution_name, data_provider, "type", source, credential_id
FROM stacked
