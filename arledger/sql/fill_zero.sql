SELECT payment_date,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT paid), 0) AS DECIMAL(28,2)) AS unpaid_total,
  CAST(coalesce(sum(amount) FILTER (WHERE paid), 0) AS DECIMAL(28,2)) AS paid_total
FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL
GROUP BY payment_date
