WITH sales AS (FROM ${clean_sales})
SELECT as_of,
       customer_id,
       (as_of - max(invoice_date)::DATE)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency,
       sum(total_amount)::DOUBLE AS monetary,
       count(DISTINCT stock_code) AS product_diversity
FROM (SELECT DISTINCT last_day(invoice_date) AS as_of FROM sales)
JOIN sales ON invoice_date::DATE <= as_of
GROUP BY as_of, customer_id
