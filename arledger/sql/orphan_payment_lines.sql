-- uses: landed_lines
SELECT customer_id, count(*) AS lines,
  coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS owed,
  coalesce(sum(CASE WHEN paid THEN amount END), 0) AS received,
  min(payment_date) AS first_date, max(payment_date) AS last_date
FROM facts WHERE customer_id NOT IN (SELECT id FROM dedup)
GROUP BY customer_id
