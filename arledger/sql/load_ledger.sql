-- uses: landed_lines
SELECT file_name, kind, lines, CASE WHEN accepted THEN lines ELSE 0 END AS loaded_rows, accepted FROM verdicts
