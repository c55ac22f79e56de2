-- uses: landed_lines
SELECT l.line_id, l.file_name, l.line_no, f.customer_id, f.payment_date, d.landed_on,
  CAST(d.landed_on - f.payment_date AS INT) AS days_late, f.amount, f.paid
FROM facts f JOIN payment_lines l USING (line_id)
JOIN (SELECT file_name, CAST(min(loaded_at) AS DATE) AS landed_on FROM payment_lines GROUP BY 1) d ON d.file_name = l.file_name
WHERE d.landed_on - f.payment_date > 30
