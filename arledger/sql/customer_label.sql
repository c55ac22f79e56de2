-- uses: landed_lines
SELECT line_id, '[' || f[1] || '] "' || f[5] || '" "' || f[4] || '"' AS label FROM c_checked WHERE n >= 5
