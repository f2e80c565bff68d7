WITH taken_back AS (
    SELECT customer_id, stock_code, invoice_no AS return_no, sold_at AS returned_at,
           sum(units)::BIGINT AS units_returned
    FROM ${returned_lines}
    GROUP BY ALL
), bought AS (
    SELECT customer_id, stock_code, invoice_no AS purchase_no, invoice_date AS purchased_at,
           sum(quantity)::BIGINT AS units_bought
    FROM ${clean_sales}
    GROUP BY ALL
)
SELECT r.*, purchase_no, purchased_at, units_bought,
       (returned_at::DATE - purchased_at::DATE)::INT AS days_later
FROM taken_back AS r
LEFT JOIN bought AS b
    ON r.customer_id = b.customer_id AND r.stock_code = b.stock_code AND purchased_at <= returned_at
QUALIFY row_number() OVER (PARTITION BY r.customer_id, r.stock_code, return_no, returned_at
                           ORDER BY purchased_at DESC, purchase_no DESC) = 1
