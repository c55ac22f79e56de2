-- uses: landed_lines
, load_daily AS (
  SELECT payment_date,
    coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS owed,
    coalesce(sum(CASE WHEN paid THEN amount END), 0) AS received
  FROM stored_payments GROUP BY payment_date)
SELECT coalesce(r.payment_date, l.payment_date) AS payment_date,
  CAST(coalesce(r.owed, 0) AS DECIMAL(28,2)) AS report_owed,
  CAST(coalesce(r.received, 0) AS DECIMAL(28,2)) AS report_received,
  CAST(coalesce(l.owed, 0) AS DECIMAL(28,2)) AS load_owed,
  CAST(coalesce(l.received, 0) AS DECIMAL(28,2)) AS load_received,
  coalesce(r.owed, 0) <> coalesce(l.owed, 0) OR coalesce(r.received, 0) <> coalesce(l.received, 0) AS differs
FROM ledger r FULL OUTER JOIN load_daily l ON r.payment_date = l.payment_date
