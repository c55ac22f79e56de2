-- uses: landed_lines
SELECT line_id, file_name, line_no, f[1] AS id_text, f[2] AS extra1, f[3] AS extra2, f[4] AS phone, f[5] AS name
FROM c_load
