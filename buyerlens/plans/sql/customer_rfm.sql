WITH sales AS (FROM ${clean_sales})
SELECT * FROM ${customer_measures}
