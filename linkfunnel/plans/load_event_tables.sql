-- needs: stacked
SELECT *, NOT ("timestamp" IS NOT NULL AND event_time IS NULL) AS time_ok FROM stacked
