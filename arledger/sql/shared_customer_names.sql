SELECT name, count(DISTINCT id) AS ids
FROM debtor_accounts WHERE id IS NOT NULL AND name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
