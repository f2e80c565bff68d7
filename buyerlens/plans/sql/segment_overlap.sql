WITH measures AS (FROM ${customer_rfm})
SELECT prediction,
       component,
       count(*) AS n_members,
       avg(exp(log_score - log_density)) AS mean_probability
FROM ${component_scores} JOIN ${mixture_scores} USING (customer_id, k)
WHERE k = 5
GROUP BY prediction, component
