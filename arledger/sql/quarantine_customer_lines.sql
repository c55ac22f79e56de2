-- uses: landed_lines
SELECT line_id, file_name, line_no, line, load_reason AS reason FROM c_checked WHERE load_reason IS NOT NULL
