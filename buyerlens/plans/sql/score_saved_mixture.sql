WITH measures AS (FROM ${customer_rfm})
SELECT * EXCLUDE (k, mahalanobis) FROM ${mixture_scores} WHERE k = 5
