SELECT customer_id, count(*) AS rows,
  CAST(coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS DECIMAL(28,2)) AS owed,
  CAST(coalesce(sum(CASE WHEN paid THEN amount END), 0) AS DECIMAL(28,2)) AS received
FROM ledger_entries
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT id FROM debtor_accounts WHERE id IS NOT NULL)
GROUP BY customer_id
