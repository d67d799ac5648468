-- needs: stacked
SELECT table_name, "type", count(*) AS rows, count(DISTINCT event_id) AS distinct_events
FROM stacked
WHERE "type" IS NOT NULL AND "type" <> CASE table_name WHEN 'selected' THEN 'connect' ELSE table_name END
GROUP BY ALL
