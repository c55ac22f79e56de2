-- uses: landed_lines
SELECT
  (SELECT CAST(coalesce(sum(owed), 0) AS DECIMAL(28,2)) FROM ledger) AS daily_owed,
  (SELECT CAST(coalesce(sum(owed), 0) AS DECIMAL(28,2)) FROM balances) AS balances_owed,
  (SELECT CAST(coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS DECIMAL(28,2)) FROM facts
     WHERE customer_id NOT IN (SELECT id FROM dedup)) AS orphan_owed,
  (SELECT CAST(coalesce(sum(received), 0) AS DECIMAL(28,2)) FROM ledger) AS daily_received,
  (SELECT CAST(coalesce(sum(received), 0) AS DECIMAL(28,2)) FROM balances) AS balances_received,
  (SELECT CAST(coalesce(sum(CASE WHEN paid THEN amount END), 0) AS DECIMAL(28,2)) FROM facts
     WHERE customer_id NOT IN (SELECT id FROM dedup)) AS orphan_received
