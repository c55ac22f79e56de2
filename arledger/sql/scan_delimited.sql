-- uses: landed_lines
SELECT 'customer_lines' AS source, line_id, f AS fields FROM c_split
UNION ALL
SELECT 'payment_lines', line_id, f FROM p_split
