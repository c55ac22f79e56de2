-- uses: landed_lines
SELECT line_id, f[4] AS raw,
  CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN coalesce(nullif(ltrim(f[4], '0'), ''), '0') ELSE f[4] END AS phone
FROM c_checked WHERE n >= 4
