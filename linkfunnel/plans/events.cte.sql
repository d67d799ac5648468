-- Event tables with event_time: M/d/yy H:mm, year 20yy, else NULL.
selected_parts AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
                   THEN string_split_regex("timestamp", '[/ :]') END AS p
    FROM selected_events
),
selected_nums AS (
    SELECT * EXCLUDE (p), p[1]::INT AS mo, p[2]::INT AS dd, 2000 + p[3]::INT AS yy, p[4]::INT AS hh, p[5]::INT AS mi
    FROM selected_parts
),
selected AS (
    SELECT * EXCLUDE (mo, dd, yy, hh, mi),
           CASE WHEN mo BETWEEN 1 AND 12 AND dd >= 1 AND hh <= 23 AND mi <= 59
                     AND dd <= day(last_day(make_date(yy, mo, 1)))
                THEN make_timestamp(yy, mo, dd, hh, mi, 0) END AS event_time
    FROM selected_nums
),
created_parts AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
                   THEN string_split_regex("timestamp", '[/ :]') END AS p
    FROM created_events
),
created_nums AS (
    SELECT * EXCLUDE (p), p[1]::INT AS mo, p[2]::INT AS dd, 2000 + p[3]::INT AS yy, p[4]::INT AS hh, p[5]::INT AS mi
    FROM created_parts
),
created AS (
    SELECT * EXCLUDE (mo, dd, yy, hh, mi),
           CASE WHEN mo BETWEEN 1 AND 12 AND dd >= 1 AND hh <= 23 AND mi <= 59
                     AND dd <= day(last_day(make_date(yy, mo, 1)))
                THEN make_timestamp(yy, mo, dd, hh, mi, 0) END AS event_time
    FROM created_nums
),
disconnected_parts AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
                   THEN string_split_regex("timestamp", '[/ :]') END AS p
    FROM disconnected_events
),
disconnected_nums AS (
    SELECT * EXCLUDE (p), p[1]::INT AS mo, p[2]::INT AS dd, 2000 + p[3]::INT AS yy, p[4]::INT AS hh, p[5]::INT AS mi
    FROM disconnected_parts
),
disconnected AS (
    SELECT * EXCLUDE (mo, dd, yy, hh, mi),
           CASE WHEN mo BETWEEN 1 AND 12 AND dd >= 1 AND hh <= 23 AND mi <= 59
                     AND dd <= day(last_day(make_date(yy, mo, 1)))
                THEN make_timestamp(yy, mo, dd, hh, mi, 0) END AS event_time
    FROM disconnected_nums
)
