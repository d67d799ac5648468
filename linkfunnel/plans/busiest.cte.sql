-- The three users with the most attempts, ties to the smaller id.
busiest AS (
    SELECT user_id FROM (
        SELECT user_id, count(*) AS n FROM selected_events WHERE user_id IS NOT NULL GROUP BY user_id
        ORDER BY n DESC, user_id ASC LIMIT 3)
)
