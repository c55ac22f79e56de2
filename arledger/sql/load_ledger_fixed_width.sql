-- uses: landed_lines
SELECT id, extra1, extra2, rpad(phone, 24, ' ') AS phone, rpad(name, 128, ' ') AS name FROM stored_customers
