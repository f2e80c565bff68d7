-- The sales in the raw lines of the table or CTE named "lines".
SELECT invoice_no,
       stock_code,
       regexp_replace(lower(trim(description, ' ')), '[^a-z0-9 ]', '', 'g') AS description,
       quantity,
       sold_at AS invoice_date,
       unit_price,
       customer_id::VARCHAR AS customer_id,
       country,
       total_amount,
       strftime(sold_at, '%Y-%m') AS month_year
FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                      customer_id, country, sold_at, total_amount
      FROM ${parsed_lines}
      WHERE is_complete AND is_positive AND is_readable)
