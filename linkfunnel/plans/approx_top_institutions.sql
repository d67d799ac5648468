WITH c AS (
    SELECT institution_name, count(*) AS attempts_estimate FROM selected_events
    WHERE institution_name IS NOT NULL GROUP BY institution_name
),
r AS (
    SELECT *, CAST(row_number() OVER (ORDER BY attempts_estimate DESC, institution_name ASC) AS INTEGER) AS top_rank FROM c
)
SELECT * FROM r WHERE top_rank <= 20
