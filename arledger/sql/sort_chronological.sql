-- uses: landed_lines
SELECT CAST(row_number() OVER (ORDER BY payment_date) AS INTEGER) AS row_no, date_label, owed, received
FROM ledger ORDER BY row_no
