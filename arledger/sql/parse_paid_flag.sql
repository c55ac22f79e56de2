-- uses: landed_lines
SELECT line_id, f[5] AS flag, is_paid AS paid FROM p_typed WHERE n >= 5
