SELECT customer_id, payment_date, extra, amount, paid FROM ledger_entries
