WITH spend AS (
    SELECT customer_id, segment, date_trunc('month', invoice_date)::DATE AS month,
           sum(total_amount) AS amount
    FROM ${segmented_sales}
    GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM spend
), customers AS (
    SELECT customer_id, segment, min(month) AS first_month FROM spend GROUP BY ALL
)
SELECT strftime(months.month, '%Y-%m') AS month_year,
       customers.segment,
       CASE WHEN later.amount IS NULL THEN 'lapsed'
            WHEN months.month = first_month THEN 'new'
            WHEN earlier.amount IS NULL THEN 'reactivated'
            WHEN later.amount > earlier.amount THEN 'grown'
            WHEN later.amount < earlier.amount THEN 'shrunk'
            ELSE 'steady'
       END AS movement,
       count(*) AS n_customers,
       sum(coalesce(later.amount, 0) - coalesce(earlier.amount, 0))::DOUBLE AS revenue_change
FROM months CROSS JOIN customers
LEFT JOIN spend AS later
    ON later.customer_id = customers.customer_id AND later.month = months.month
LEFT JOIN spend AS earlier
    ON earlier.customer_id = customers.customer_id
    AND earlier.month = months.month - INTERVAL 1 MONTH
WHERE later.amount IS NOT NULL OR earlier.amount IS NOT NULL
GROUP BY ALL
