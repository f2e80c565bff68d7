WITH sales AS (FROM ${clean_sales}),
places AS (SELECT DISTINCT customer_id, country FROM sales)
SELECT * FROM ${features_with_countries}
