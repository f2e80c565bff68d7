WITH rfm AS (FROM ${customer_rfm}),
favourites AS (
    SELECT customer_id, stock_code AS favourite_code
    FROM ${clean_sales}
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY sum(total_amount) DESC, stock_code) = 1
), named AS (
    SELECT customer_id, persona
    FROM ${current_segments} JOIN ${personas} ON segment = prediction
    WHERE run_date = (SELECT max(run_date) FROM segment_exports)
)
SELECT customer_id, recency, frequency, monetary, favourite_code, persona
FROM rfm JOIN favourites USING (customer_id) LEFT JOIN named USING (customer_id)
WHERE frequency > 1 AND recency > 90 AND monetary >= (SELECT median(monetary) FROM rfm)
