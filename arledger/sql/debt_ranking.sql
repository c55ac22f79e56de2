WITH debts AS (
  SELECT customer_id AS id, sum(amount) AS owed FROM ledger_entries
  WHERE NOT paid AND customer_id IN (SELECT id FROM debtor_accounts WHERE id IS NOT NULL)
  GROUP BY customer_id HAVING sum(amount) > 0)
SELECT row_number() OVER ranked AS position, id, owed, sum(owed) OVER ranked AS owed_so_far,
       CAST(sum(owed) OVER ranked AS DOUBLE) / CAST(sum(owed) OVER () AS DOUBLE) AS share
FROM debts WINDOW ranked AS (ORDER BY owed DESC, id)
