WITH clusters AS (FROM ${run_clusters}),
runs AS (SELECT DISTINCT run_date FROM clusters),
cells AS (
    SELECT a.run_date AS run_a, b.run_date AS run_b,
           a.prediction AS cluster_a, b.prediction AS cluster_b,
           count(*) AS n
    FROM clusters AS a JOIN clusters AS b USING (customer_id)
    GROUP BY ALL
), together AS (
    SELECT run_a, run_b, sum(n) AS total, sum(n * (n - 1) / 2) AS in_both FROM cells GROUP BY ALL
), first_run AS (
    SELECT run_a, run_b, sum(n * (n - 1) / 2) AS in_a
    FROM (SELECT run_a, run_b, cluster_a, sum(n) AS n FROM cells GROUP BY ALL)
    GROUP BY ALL
), second_run AS (
    SELECT run_a, run_b, sum(n * (n - 1) / 2) AS in_b, sum(largest) AS n_pure
    FROM (SELECT run_a, run_b, cluster_b, sum(n) AS n, max(n) AS largest FROM cells GROUP BY ALL)
    GROUP BY ALL
), counted AS (
    SELECT *, in_a * in_b / nullif(total * (total - 1) / 2, 0) AS expected
    FROM (SELECT a.run_date AS run_a, b.run_date AS run_b
          FROM runs AS a JOIN runs AS b ON a.run_date < b.run_date)
    LEFT JOIN together USING (run_a, run_b)
    LEFT JOIN first_run USING (run_a, run_b)
    LEFT JOIN second_run USING (run_a, run_b)
)
SELECT run_a,
       run_b,
       coalesce(total, 0)::BIGINT AS n_shared,
       if((in_a + in_b) / 2 = expected, 1, (in_both - expected) / ((in_a + in_b) / 2 - expected))
           AS adjusted_rand,
       n_pure / total AS purity
FROM counted
