SELECT payment_date,
  CAST(CASE WHEN count(*) FILTER (WHERE NOT paid) > 0 THEN coalesce(sum(amount) FILTER (WHERE NOT paid), 0) END AS DECIMAL(28,2)) AS unpaid_total,
  CAST(CASE WHEN count(*) FILTER (WHERE paid) > 0 THEN coalesce(sum(amount) FILTER (WHERE paid), 0) END AS DECIMAL(28,2)) AS paid_total
FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL
GROUP BY payment_date
