-- uses: landed_lines
SELECT date_label, owed, received FROM ledger
