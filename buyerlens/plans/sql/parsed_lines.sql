-- The raw lines of the table or CTE named "lines", with their time and total where readable.
SELECT *,
       CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):\d\d')
            THEN try_strptime(regexp_replace(invoice_date, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
       END AS sold_at,
       TRY_CAST(round(TRY_CAST(unit_price::VARCHAR AS DECIMAL(24, 6)) * quantity, 2)
                AS DECIMAL(18, 2)) AS total_amount,
       invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
           AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
           AND customer_id IS NOT NULL AND country IS NOT NULL
           AND NOT isnan(unit_price) AS is_complete,
       quantity > 0 AND unit_price > 0 AS is_positive,
       sold_at IS NOT NULL AND total_amount IS NOT NULL AS is_readable
FROM lines
