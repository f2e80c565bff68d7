-- One row per customer of the table or CTE named "sales".
SELECT customer_id,
       min(invoice_date) AS first_purchase,
       max(invoice_date) AS last_purchase,
       (max(max(invoice_date)) OVER ()::DATE - last_purchase::DATE)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency,
       sum(total_amount)::DOUBLE AS monetary,
       count(DISTINCT stock_code) AS product_diversity,
       sum(quantity)::BIGINT AS total_quantity
FROM sales
GROUP BY customer_id
