WITH placed AS (
    SELECT segment, min(invoice_date) AS ordered_at, sum(total_amount) AS amount
    FROM ${segmented_sales}
    GROUP BY segment, customer_id, invoice_no
)
SELECT segment,
       (dayofweek(ordered_at) + 1)::INT AS day_of_week,
       hour(ordered_at)::INT AS hour_of_day,
       count(*) AS n_orders,
       sum(amount)::DOUBLE AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS order_share
FROM placed
GROUP BY segment, day_of_week, hour_of_day
