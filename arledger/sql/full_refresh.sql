-- uses: landed_lines
SELECT customer_id, payment_date, extra, amount, paid FROM stored_payments
