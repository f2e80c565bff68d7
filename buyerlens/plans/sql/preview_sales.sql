SELECT *
FROM ${clean_sales}
ORDER BY invoice_date, invoice_no, stock_code, description, quantity, unit_price,
         customer_id, country
LIMIT 10
