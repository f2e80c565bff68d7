WITH sales AS (
    SELECT *, min(month_year) OVER (PARTITION BY customer_id) AS cohort FROM ${clean_sales}
), calendar AS (
    FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort)
    JOIN (SELECT DISTINCT month_year FROM sales) ON month_year >= cohort
)
SELECT cohort,
       month_year,
       date_diff('month', (cohort || '-01')::DATE, (month_year || '-01')::DATE)::INT
           AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS n_active,
       n_active / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM calendar LEFT JOIN sales USING (cohort, month_year)
GROUP BY cohort, month_year, cohort_size
