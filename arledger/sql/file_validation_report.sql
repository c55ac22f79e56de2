-- uses: landed_lines
SELECT file_name, kind, lines, malformed, accepted, CAST(first_bad_line_no AS INTEGER) AS first_bad_line_no, first_reason
FROM verdicts
