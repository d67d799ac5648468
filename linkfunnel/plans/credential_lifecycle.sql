-- needs: events
WITH ids AS (
    SELECT credential_id FROM created WHERE credential_id IS NOT NULL
    UNION SELECT credential_id FROM disconnected WHERE credential_id IS NOT NULL
),
c AS (SELECT credential_id, count(*) AS n, min(event_time) AS first_created_at FROM created GROUP BY 1),
d AS (SELECT credential_id, count(*) AS n, min(event_time) AS lo, max(event_time) AS hi FROM disconnected GROUP BY 1)
SELECT i.credential_id, coalesce(c.n, 0) AS creations, coalesce(d.n, 0) AS drops, c.first_created_at,
       d.lo AS first_disconnected_at, d.hi AS last_disconnected_at, coalesce(c.n, 0) = 0 AS never_created,
       c.first_created_at IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM disconnected x WHERE x.credential_id = i.credential_id AND x.event_time >= c.first_created_at
       ) AS connected_at_end
FROM ids i LEFT JOIN c USING (credential_id) LEFT JOIN d USING (credential_id)
