-- uses: landed_lines
SELECT id, name, first_line_id, lines FROM dedup
