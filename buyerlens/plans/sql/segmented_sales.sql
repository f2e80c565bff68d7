SELECT * REPLACE (coalesce(segment, -1) AS segment)
FROM ${clean_sales} LEFT JOIN ${current_segments} USING (customer_id)
