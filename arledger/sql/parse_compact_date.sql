-- uses: landed_lines
SELECT line_id, pdate AS payment_date FROM p_typed WHERE n >= 2
