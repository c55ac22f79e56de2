WITH named AS (SELECT id, count(name) AS n FROM debtor_accounts WHERE id IS NOT NULL GROUP BY id),
charges AS (SELECT e.*, n FROM ledger_entries e LEFT JOIN named ON id = customer_id),
measures AS (SELECT * FROM (VALUES ('owed', false), ('received', true)) AS m(measure, flag))
SELECT measure,
  coalesce(sum(amount) FILTER (payment_date IS NOT NULL), 0) AS by_date_total,
  coalesce(sum(amount) FILTER (payment_date IS NULL), 0) AS undated,
  coalesce(sum(amount) FILTER (n IS NULL), 0) AS unknown_customer,
  coalesce(sum(amount) FILTER (n = 0), 0) AS nameless,
  coalesce(sum(amount * (n - 1)) FILTER (n > 1), 0) AS repeated_id,
  coalesce(sum(amount * n) FILTER (n > 0), 0) AS by_name_total
FROM measures LEFT JOIN charges ON paid = flag GROUP BY measure
