WITH bought AS (SELECT DISTINCT segment, customer_id, stock_code FROM ${segmented_sales})
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY n_buyers DESC, stock_code)::INT
           AS offer_rank,
       segment,
       stock_code,
       n_buyers
FROM (SELECT DISTINCT segment, customer_id FROM bought)
JOIN (SELECT segment, stock_code, count(*) AS n_buyers FROM bought GROUP BY ALL) USING (segment)
ANTI JOIN bought USING (customer_id, stock_code)
QUALIFY offer_rank <= 3
