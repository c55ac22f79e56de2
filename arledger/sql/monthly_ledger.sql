-- uses: landed_lines
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, sum(owed) AS owed, sum(received) AS received
FROM ledger GROUP BY 1
