-- needs: stacked busiest
SELECT * FROM stacked WHERE user_id IN (SELECT user_id FROM busiest)
