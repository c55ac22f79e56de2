SELECT line_id, file_name, line_no, line, loaded_at FROM payment_lines
