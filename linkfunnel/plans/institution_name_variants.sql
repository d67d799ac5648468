-- needs: stacked
WITH n AS (
    SELECT institution_name, count(*) AS rows,
           trim(regexp_replace(lower(nfc_normalize(institution_name)), '[ \t\n\r\f\x0B]+', ' ', 'g')) AS folded_name
    FROM stacked WHERE institution_name IS NOT NULL GROUP BY institution_name
),
f AS (SELECT *, count(*) OVER (PARTITION BY folded_name) AS spellings FROM n)
SELECT folded_name, institution_name, rows, spellings FROM f WHERE spellings >= 2
