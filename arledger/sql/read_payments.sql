-- uses: landed_lines
SELECT line_id, customer_id, payment_date, extra, amount, paid FROM stored_payments
