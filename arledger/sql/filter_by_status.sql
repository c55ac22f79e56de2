SELECT CASE WHEN paid THEN 'received' ELSE 'owed' END AS status, customer_id, payment_date, amount
FROM ledger_entries WHERE paid IS NOT NULL
