SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS row_no, name, owed, received FROM (
  SELECT c.name,
    CAST(coalesce(sum(CASE WHEN NOT p.paid THEN p.amount END), 0) AS DECIMAL(28,2)) AS owed,
    CAST(coalesce(sum(CASE WHEN p.paid THEN p.amount END), 0) AS DECIMAL(28,2)) AS received
  FROM ledger_entries p JOIN debtor_accounts c ON p.customer_id = c.id
  WHERE c.name IS NOT NULL
  GROUP BY c.name)
ORDER BY row_no
