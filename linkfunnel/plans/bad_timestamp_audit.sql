-- needs: stacked
SELECT table_name, "timestamp", count(*) AS rows FROM stacked WHERE event_time IS NULL GROUP BY ALL
