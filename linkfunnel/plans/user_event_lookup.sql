-- needs: busiest
SELECT * FROM selected_events WHERE user_id IN (SELECT user_id FROM busiest)
