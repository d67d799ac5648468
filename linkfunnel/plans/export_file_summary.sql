-- needs: export
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE ends_with(raw_data, chr(13))) AS crlf_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'reject') AS reject_lines,
       count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind = 'record' AND n < 8) AS short_records
FROM x_kind GROUP BY file_name
