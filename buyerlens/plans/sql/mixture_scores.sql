-- Each customer in the table or CTE named "measures", scored with every saved mixture.
WITH led AS (
    SELECT *, max(log_score) OVER (PARTITION BY customer_id, k) AS best FROM ${component_scores}
), summed AS (
    SELECT *,
           best + ln(sum(exp(log_score - best)) OVER (PARTITION BY customer_id, k)) AS log_density
    FROM led
)
SELECT customer_id,
       k,
       first(component ORDER BY log_score DESC, component) AS prediction,
       list(component ORDER BY log_score DESC, component)[2] AS runner_up,
       max(exp(log_score - log_density)) AS confidence,
       exp(-sum(exp(log_score - log_density) * (log_score - log_density))) AS effective_segments,
       max(log_density) AS log_density,
       sqrt(first(squared ORDER BY log_score DESC, component)) AS mahalanobis
FROM summed
GROUP BY customer_id, k
