-- uses: landed_lines
SELECT line_id,
  CASE WHEN f[2] = '' THEN '-1' ELSE f[2] END AS extra1,
  CASE WHEN f[3] = '' THEN '-1' ELSE f[3] END AS extra2,
  CASE WHEN f[4] = '' THEN '-1' ELSE f[4] END AS phone
FROM c_load
