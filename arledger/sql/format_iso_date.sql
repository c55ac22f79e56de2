SELECT DISTINCT payment_date, strftime(payment_date, '%Y-%m-%d') AS iso_date
FROM ledger_entries WHERE payment_date IS NOT NULL
