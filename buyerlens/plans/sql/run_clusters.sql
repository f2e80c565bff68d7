-- Each customer's cluster in each run that lists it, with the runs numbered from 1.
SELECT run_date, dense_rank() OVER (ORDER BY run_date) AS run_no, customer_id,
       min(prediction) AS prediction
FROM segment_exports
GROUP BY run_date, customer_id
