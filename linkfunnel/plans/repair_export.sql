-- needs: export
SELECT file_name, line_no,
       nullif(f[1], '') AS event_id, nullif(f[2], '') AS user_id, nullif(f[3], '') AS "timestamp",
       nullif(f[4], '') AS institution_name, nullif(f[5], '') AS data_provider, nullif(f[6], '') AS "type",
       nullif(f[7], '') AS source, nullif(f[8], '') AS credential_id
FROM x_kind WHERE kind = 'record'
