SELECT payment_date,
  CAST(coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS DECIMAL(28,2)) AS owed,
  CAST(coalesce(sum(CASE WHEN paid THEN amount END), 0) AS DECIMAL(28,2)) AS received
FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL
GROUP BY payment_date
