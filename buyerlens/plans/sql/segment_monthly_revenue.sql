WITH monthly AS (
    SELECT month_year,
           segment,
           count(DISTINCT customer_id) AS n_buyers,
           count(DISTINCT (customer_id, invoice_no)) AS n_orders,
           sum(total_amount)::DOUBLE AS revenue
    FROM ${segmented_sales}
    GROUP BY month_year, segment
)
SELECT monthly.*,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month_year), 0) AS revenue_share,
       n_buyers / n_listed AS active_share
FROM monthly
LEFT JOIN (SELECT segment, count(*) AS n_listed FROM ${current_segments} GROUP BY segment)
    USING (segment)
