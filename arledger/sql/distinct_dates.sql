-- uses: landed_lines
SELECT DISTINCT payment_date FROM facts
