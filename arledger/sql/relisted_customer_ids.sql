-- uses: landed_lines
SELECT r.id, count(*) AS lines, count(DISTINCT f[5]) AS names, count(DISTINCT file_name) AS files,
       min(d.name) AS last_name
FROM (SELECT f[1] AS id, f, file_name FROM c_report) r JOIN dedup d ON d.id = r.id
GROUP BY r.id HAVING count(*) >= 2
