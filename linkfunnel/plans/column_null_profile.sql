SELECT 'selected' AS table_name, 'event_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "event_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("event_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "user_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("user_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'timestamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("timestamp", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'institution_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "institution_name" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("institution_name", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'data_provider' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "data_provider" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("data_provider", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "type" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("type", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'source' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "source" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("source", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'selected' AS table_name, 'credential_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "credential_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("credential_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM selected_events
UNION ALL
SELECT 'created' AS table_name, 'event_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "event_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("event_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "user_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("user_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'timestamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("timestamp", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'institution_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "institution_name" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("institution_name", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'data_provider' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "data_provider" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("data_provider", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "type" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("type", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'source' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "source" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("source", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'created' AS table_name, 'credential_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "credential_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("credential_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM created_events
UNION ALL
SELECT 'disconnected' AS table_name, 'event_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "event_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("event_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'user_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "user_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("user_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'timestamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("timestamp", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'institution_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "institution_name" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("institution_name", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'data_provider' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "data_provider" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("data_provider", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "type" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("type", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'source' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "source" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("source", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
UNION ALL
SELECT 'disconnected' AS table_name, 'credential_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "credential_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match("credential_id", '[ \t\n\r\f\x0B]*')) AS blanks
FROM disconnected_events
