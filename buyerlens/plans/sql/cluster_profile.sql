SELECT coalesce(segment, -1) AS segment,
       count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers,
       avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary,
       avg(tenure) AS avg_tenure,
       avg(avg_order_value) AS avg_order_value
FROM ${customer_features} LEFT JOIN ${current_segments} USING (customer_id)
GROUP BY ALL
