WITH measures AS (FROM ${customer_rfm}),
points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, k AS run, prediction, log_density,
           [ln(1 + recency), ln(1 + frequency), ln(1 + monetary)] AS point
    FROM ${mixture_scores} JOIN measures USING (customer_id)
)
SELECT run::INT AS k,
       count(DISTINCT prediction)::INT AS n_occupied,
       sum(log_density) AS log_likelihood,
       (10 * run - 1) * ln(count(*)) - 2 * log_likelihood AS bic,
       avg(score) AS silhouette,
       row_number() OVER (ORDER BY round(avg(score), 12) DESC NULLS LAST, run) = 1 AS chosen
FROM ${pairwise_silhouettes}
GROUP BY run
