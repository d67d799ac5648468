-- needs: stacked
WITH v AS (
    SELECT table_name, event_id, count(*) AS rows FROM stacked WHERE event_id IS NOT NULL GROUP BY ALL
),
d AS (
    SELECT table_name, event_id, count(*) AS versions FROM (
        SELECT DISTINCT table_name, event_id, user_id, "timestamp", institution_name, data_provider, "type", source, credential_id
        FROM stacked WHERE event_id IS NOT NULL) GROUP BY ALL
)
SELECT v.table_name, v.event_id, v.rows, d.versions, d.versions = 1 AS exact_copies
FROM v JOIN d USING (table_name, event_id)
WHERE v.rows >= 2
