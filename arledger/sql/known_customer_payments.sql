-- uses: landed_lines
SELECT line_id, customer_id, payment_date, amount, paid FROM facts
WHERE customer_id IN (SELECT id FROM dedup)
