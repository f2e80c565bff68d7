WITH lines AS (SELECT *, count(*) AS n_copies FROM invoice_lines GROUP BY ALL)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN NOT is_complete THEN 'missing_value'
            WHEN quantity <= 0 THEN 'quantity'
            WHEN unit_price <= 0 THEN 'price'
            WHEN sold_at IS NULL THEN 'date'
            WHEN total_amount IS NULL THEN 'overflow'
            ELSE 'duplicate'
       END AS reason,
       n_copies - (reason = 'duplicate')::INT AS n_rejected
FROM ${parsed_lines}
WHERE n_rejected > 0
