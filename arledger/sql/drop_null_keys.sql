SELECT customer_id, payment_date, extra, amount, paid
FROM ledger_entries WHERE payment_date IS NOT NULL AND paid IS NOT NULL
