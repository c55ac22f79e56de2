-- uses: landed_lines
SELECT 'dates' AS sheet, CAST(row_number() OVER (ORDER BY payment_date) AS INTEGER) AS row_no,
       date_label AS label, CAST(NULL AS VARCHAR) AS id, CAST(NULL AS VARCHAR) AS name, owed, received
FROM ledger
UNION ALL
SELECT 'debtors', CAST(row_number() OVER (ORDER BY first_file, first_line_no, first_line_id) AS INTEGER),
       NULL, id, name, owed, received
FROM balances
