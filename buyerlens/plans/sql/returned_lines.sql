WITH lines AS (SELECT DISTINCT * FROM invoice_lines)
SELECT customer_id::VARCHAR AS customer_id, stock_code, invoice_no, sold_at,
       -quantity::BIGINT AS units, -total_amount AS amount
FROM ${parsed_lines}
WHERE is_complete AND is_readable AND quantity < 0 AND unit_price > 0
