-- uses: landed_lines
SELECT line_id, strftime(pdate, '%d/%m/%Y') AS date_label FROM p_typed WHERE n >= 2
