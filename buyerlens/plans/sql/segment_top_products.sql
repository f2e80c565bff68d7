WITH bought AS (FROM ${segmented_sales}),
popular AS (
    SELECT segment, stock_code, count(DISTINCT customer_id) AS n_buyers,
           sum(total_amount)::DOUBLE AS revenue
    FROM bought
    GROUP BY ALL
)
SELECT segment,
       stock_code,
       row_number() OVER (PARTITION BY segment ORDER BY n_buyers DESC, stock_code)::INT
           AS product_rank,
       description,
       n_buyers,
       revenue,
       (n_buyers / in_segment) / (of_product / (SELECT count(DISTINCT customer_id) FROM bought))
           AS lift
FROM popular
JOIN (SELECT segment, count(DISTINCT customer_id) AS in_segment FROM bought GROUP BY ALL)
    USING (segment)
JOIN (SELECT stock_code, count(DISTINCT customer_id) AS of_product FROM bought GROUP BY ALL)
    USING (stock_code)
JOIN ${product_descriptions} USING (stock_code)
QUALIFY product_rank <= 20
