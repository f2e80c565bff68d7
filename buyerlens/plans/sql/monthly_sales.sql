SELECT month_year,
       country,
       count(*) AS n_lines,
       count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers,
       sum(quantity)::BIGINT AS units,
       sum(total_amount)::DOUBLE AS revenue,
       revenue / n_invoices AS avg_order_value
FROM ${clean_sales}
GROUP BY month_year, country
