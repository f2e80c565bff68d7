WITH sales AS (FROM ${clean_sales}),
places AS (
    SELECT customer_id, country
    FROM sales
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
)
SELECT * FROM ${features_with_countries}
