-- uses: landed_lines
SELECT id, extra1, extra2, phone, name FROM stored_customers
