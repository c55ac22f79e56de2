-- uses: landed_lines
SELECT line_id, substr(padded, 1, 2) || '/' || substr(padded, 3, 2) || '/' || substr(padded, 5) AS slashed
FROM p_padded WHERE n >= 2
