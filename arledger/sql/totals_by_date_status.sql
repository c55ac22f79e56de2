SELECT payment_date, paid, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL
GROUP BY payment_date, paid
