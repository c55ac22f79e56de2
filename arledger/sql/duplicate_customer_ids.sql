SELECT id, count(*) AS rows, count(DISTINCT name) AS names
FROM debtor_accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
