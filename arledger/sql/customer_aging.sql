WITH aged AS (
  SELECT customer_id, amount, DATE '2015-12-31' - payment_date AS age FROM ledger_entries
  WHERE NOT paid AND customer_id IS NOT NULL AND payment_date <= DATE '2015-12-31')
SELECT customer_id, (SELECT min(name) FROM debtor_accounts a WHERE a.id = customer_id) AS name,
  coalesce(sum(amount) FILTER (age <= 30), 0) AS days_0_30,
  coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
  coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
  coalesce(sum(amount) FILTER (age > 90), 0) AS days_over_90,
  coalesce(sum(amount), 0) AS total
FROM aged GROUP BY customer_id
