SELECT p.customer_id, p.payment_date, p.extra, p.amount, p.paid,
       c.id, c.extra1, c.extra2, c.phone, c.name
FROM ledger_entries p LEFT JOIN debtor_accounts c ON p.customer_id = c.id
