WITH sales AS (FROM ${combined_sales})
SELECT * EXCLUDE (n_now, n_before),
       CASE WHEN n_before IS NULL THEN 'inserted' WHEN n_now > n_before THEN 'updated'
            ELSE 'unchanged' END
           AS change_kind
FROM ${customer_measures}
JOIN (SELECT customer_id, count(*) AS n_now FROM sales GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n_before FROM ${clean_sales} GROUP BY ALL)
    USING (customer_id)
