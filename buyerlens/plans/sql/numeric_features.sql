-- The features without countries, per customer of the table or CTE named "sales".
SELECT *,
       greatest(last_purchase::DATE - first_purchase::DATE, 1)::INT AS tenure,
       (dayofweek(last_purchase) + 1)::INT AS last_purchase_day_of_week,
       hour(last_purchase)::INT AS last_purchase_hour,
       ln(1 + recency) AS log_recency,
       ln(1 + frequency) AS log_frequency,
       ln(1 + monetary) AS log_monetary,
       ln(1 + tenure) AS log_tenure,
       ln(1 + product_diversity) AS log_product_diversity,
       ln(1 + total_quantity) AS log_total_quantity,
       monetary / frequency AS avg_order_value,
       tenure / frequency AS avg_days_between_purchases,
       (frequency > 1)::INT AS is_returning
FROM ${customer_measures}
