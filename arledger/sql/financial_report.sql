WITH daily AS (
  SELECT payment_date,
    CAST(coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS DECIMAL(28,2)) AS owed,
    CAST(coalesce(sum(CASE WHEN paid THEN amount END), 0) AS DECIMAL(28,2)) AS received
  FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL GROUP BY payment_date),
by_name AS (
  SELECT c.name,
    CAST(coalesce(sum(CASE WHEN NOT p.paid THEN p.amount END), 0) AS DECIMAL(28,2)) AS owed,
    CAST(coalesce(sum(CASE WHEN p.paid THEN p.amount END), 0) AS DECIMAL(28,2)) AS received
  FROM ledger_entries p JOIN debtor_accounts c ON p.customer_id = c.id
  WHERE c.name IS NOT NULL GROUP BY c.name)
SELECT 'by_date' AS sheet, CAST(row_number() OVER (ORDER BY payment_date) AS INTEGER) AS row_no,
       payment_date, CAST(NULL AS VARCHAR) AS name, owed, received FROM daily
UNION ALL
SELECT 'by_name', CAST(row_number() OVER (ORDER BY name) AS INTEGER), NULL, name, owed, received FROM by_name
