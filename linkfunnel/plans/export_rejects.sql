-- needs: export
SELECT file_name, line_no, CAST(n AS INTEGER) AS fields, raw_data FROM x_kind WHERE kind = 'reject'
