-- uses: landed_lines
SELECT id, name, owed, received FROM balances
