WITH accounts AS (
  SELECT id, max(name) AS name FROM debtor_accounts WHERE id IS NOT NULL GROUP BY id),
per_id AS (
  SELECT customer_id,
    coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS owed,
    coalesce(sum(CASE WHEN paid THEN amount END), 0) AS received
  FROM ledger_entries GROUP BY customer_id)
SELECT a.id, a.name, CAST(coalesce(p.owed, 0) AS DECIMAL(28,2)) AS owed,
       CAST(coalesce(p.received, 0) AS DECIMAL(28,2)) AS received
FROM accounts a LEFT JOIN per_id p ON p.customer_id = a.id
