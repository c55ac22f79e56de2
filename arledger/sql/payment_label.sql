SELECT '[' || customer_id || '] "' || strftime(payment_date, '%Y-%m-%d') || '" "' || CAST(amount AS VARCHAR)
       || '" "' || CASE WHEN paid THEN 'True' WHEN NOT paid THEN 'False' END || '"' AS label
FROM ledger_entries
