WITH daily AS (
  SELECT customer_id, payment_date, count(*) AS charges,
    coalesce(sum(amount) FILTER (NOT paid), 0) AS owed, coalesce(sum(amount) FILTER (paid), 0) AS received
  FROM ledger_entries
  WHERE payment_date IS NOT NULL AND paid IS NOT NULL AND customer_id IN (SELECT id FROM debtor_accounts WHERE id IS NOT NULL)
  GROUP BY customer_id, payment_date)
SELECT customer_id, payment_date, charges, owed, received,
  sum(owed) OVER so_far AS owed_to_date, sum(received) OVER so_far AS received_to_date
FROM daily WINDOW so_far AS (PARTITION BY customer_id ORDER BY payment_date)
