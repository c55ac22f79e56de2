-- uses: landed_lines
SELECT customer_id, payment_date, extra, amount, paid, count(*) AS lines, count(DISTINCT file_name) AS files,
       CAST(amount * (count(*) - 1) AS DECIMAL(28,2)) AS surplus
FROM stored_payments JOIN payment_lines USING (line_id)
GROUP BY customer_id, payment_date, extra, amount, paid HAVING count(*) > 1
