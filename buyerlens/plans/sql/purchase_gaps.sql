WITH sales AS (FROM ${clean_sales}),
placed AS (SELECT customer_id, invoice_no, min(invoice_date)::DATE AS day FROM sales GROUP BY ALL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM placed),
described AS (
    SELECT customer_id,
           count(*) AS n_orders,
           avg(gap) AS mean_gap_days,
           median(gap)::DOUBLE AS median_gap_days,
           max(gap)::INT AS max_gap_days,
           ((SELECT max(invoice_date)::DATE FROM sales) - max(day))::INT AS silent_days
    FROM gaps
    GROUP BY customer_id
)
SELECT *, coalesce(silent_days > max_gap_days, false) AS overdue FROM described
