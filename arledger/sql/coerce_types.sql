-- uses: landed_lines
SELECT line_id, id, extra1, extra2, id IS NOT NULL AND extra1 IS NOT NULL AND extra2 IS NOT NULL AS valid
FROM (
  SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
    CASE WHEN f[2] = '' THEN -1 WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS extra1,
    CASE WHEN f[3] = '' THEN -1 WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS extra2
  FROM c_checked WHERE n >= 5)
