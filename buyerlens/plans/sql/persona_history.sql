WITH listed AS (FROM ${run_clusters} JOIN ${personas} USING (run_date, prediction)),
flagged AS (
    SELECT *, (lag(persona) OVER past = persona AND lag(run_no) OVER past = run_no - 1)
              IS NOT TRUE AS opens
    FROM listed
    WINDOW past AS (PARTITION BY customer_id ORDER BY run_no)
), stretches AS (
    SELECT customer_id, persona, stretch, min(run_date) AS valid_from, max(run_no) + 1 AS run_no,
           count(*)::INT AS n_runs
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY run_no) AS stretch
          FROM flagged)
    GROUP BY customer_id, persona, stretch
)
SELECT customer_id, valid_from, run_date AS valid_to, persona, n_runs,
       run_date IS NULL AS is_current
FROM stretches LEFT JOIN (SELECT DISTINCT run_no, run_date FROM listed) USING (run_no)
