-- uses: landed_lines
SELECT payment_date, date_label, owed, received FROM ledger
