WITH measures AS (FROM ${customer_rfm})
SELECT customer_id,
       row_number() OVER (ORDER BY round(log_density, 9), customer_id::BIGINT) AS outlier_rank,
       prediction, log_density, mahalanobis, recency, frequency, monetary
FROM ${mixture_scores} JOIN measures USING (customer_id)
WHERE k = 5
QUALIFY outlier_rank <= ceil(count(*) OVER () / 100)
