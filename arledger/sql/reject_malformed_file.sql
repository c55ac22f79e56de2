-- uses: landed_lines
SELECT file_name, lines, malformed AS malformed_lines, accepted FROM verdicts WHERE kind = 'payments'
