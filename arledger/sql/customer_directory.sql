-- uses: landed_lines
SELECT id, name, CAST(0 AS DECIMAL(28,2)) AS owed, CAST(0 AS DECIMAL(28,2)) AS received FROM dedup
