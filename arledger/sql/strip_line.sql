-- uses: landed_lines
SELECT line_id, array_to_string(f, ';') AS stripped FROM p_split
