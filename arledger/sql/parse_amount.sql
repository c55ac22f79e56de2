-- uses: landed_lines
SELECT line_id, f[4] AS raw, amt AS amount FROM p_typed WHERE n >= 4
