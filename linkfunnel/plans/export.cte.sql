-- Export lines prepared and classified.
x_prep AS (
    SELECT file_name, line_no, raw_data,
           regexp_replace(regexp_replace(raw_data, '\r$', ''), '^\x{FEFF}', '') AS b
    FROM export_lines
),
x_line AS (
    SELECT *, CASE WHEN length(b) >= 2 AND starts_with(b, '"') AND ends_with(b, '"') THEN substr(b, 2, length(b) - 2) ELSE b END AS line
    FROM x_prep
),
x_split AS (
    SELECT *, string_split(line, chr(9)) AS f FROM x_line
),
x_kind AS (
    SELECT *, len(f) AS n,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN len(f) = 8 AND upper(trim(f[1], ' ')) = 'EVENT_ID' AND upper(trim(f[2], ' ')) = 'USER_ID'
                     AND upper(trim(f[3], ' ')) = 'TIMESTAMP' AND upper(trim(f[4], ' ')) = 'INSTITUTION_NAME'
                     AND upper(trim(f[5], ' ')) = 'DATA_PROVIDER' AND upper(trim(f[6], ' ')) = 'TYPE'
                     AND upper(trim(f[7], ' ')) = 'SOURCE' AND upper(trim(f[8], ' ')) = 'CREDENTIAL_ID' THEN 'header'
                WHEN len(f) > 8 THEN 'reject'
                ELSE 'record' END AS kind
    FROM x_split
)
