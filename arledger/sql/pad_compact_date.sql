-- uses: landed_lines
SELECT line_id, f[2] AS raw, padded FROM p_padded WHERE n >= 2
