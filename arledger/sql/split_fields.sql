-- uses: landed_lines
SELECT line_id, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM p_split
