WITH clusters AS (FROM ${run_clusters}),
runs AS (SELECT DISTINCT run_no, run_date FROM clusters),
moves AS (
    SELECT coalesce(a.run_no, b.run_no - 1) AS run_no,
           coalesce(a.prediction, -1) AS from_cluster,
           coalesce(b.prediction, -1) AS to_cluster,
           count(*) AS n_customers
    FROM clusters AS a
    FULL JOIN clusters AS b ON a.customer_id = b.customer_id AND a.run_no + 1 = b.run_no
    GROUP BY ALL
)
SELECT earlier.run_date AS from_run, later.run_date AS to_run, from_cluster, to_cluster,
       n_customers,
       n_customers / sum(n_customers) OVER (PARTITION BY moves.run_no, from_cluster) AS share
FROM moves
JOIN runs AS earlier ON earlier.run_no = moves.run_no
JOIN runs AS later ON later.run_no = moves.run_no + 1
