SELECT customer_id::VARCHAR AS customer_id, min(prediction) AS segment
FROM segment_exports
WHERE run_date = (SELECT max(run_date) FROM segment_exports)
GROUP BY ALL
