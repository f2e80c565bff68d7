SELECT customer_id, run_date, prediction, country_group, recency, frequency, monetary,
       min(run_date) OVER (PARTITION BY customer_id) AS first_run_date,
       run_date = max(run_date) OVER () AS in_latest_run
FROM segment_exports
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY run_date DESC, prediction, country_group) = 1
