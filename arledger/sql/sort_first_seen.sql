-- uses: landed_lines
SELECT CAST(row_number() OVER (ORDER BY first_file, first_line_no, first_line_id) AS INTEGER) AS row_no,
       id, name, owed, received
FROM balances ORDER BY row_no
