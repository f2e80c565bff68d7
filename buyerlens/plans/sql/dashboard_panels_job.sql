WITH samples AS (
    SELECT run_date, prediction, string_agg(customer_id, ',' ORDER BY sample_no) AS sample_ids
    FROM ${cluster_sample}
    GROUP BY ALL
), positions AS (
    SELECT run_date, prediction,
           (x - min(x) OVER run) / nullif(max(x) OVER run - min(x) OVER run, 0) AS across,
           (y - min(y) OVER run) / nullif(max(y) OVER run - min(y) OVER run, 0) AS up
    FROM run_map_points
    WHERE isfinite(x) AND isfinite(y)
    WINDOW run AS (PARTITION BY run_date)
), cells AS (
    SELECT run_date, prediction, count(*) AS n
    FROM positions
    GROUP BY run_date, prediction,
             least(floor(coalesce(across, 0) * 50), 49), least(floor(coalesce(up, 0) * 50), 49)
), maps AS (
    SELECT run_date, prediction, sum(n)::BIGINT AS n_points, count(*) AS n_cells, max(n) AS peak
    FROM cells
    GROUP BY ALL
), curves AS (
    SELECT run_date, first(k ORDER BY silhouette DESC, k)::INT AS best_k
    FROM run_scores
    WHERE isfinite(silhouette)
    GROUP BY run_date
)
SELECT run_date, prediction, number_of_customers, share,
       customers_text, recency_text, frequency_text, monetary_text, persona, sample_ids,
       coalesce(n_points, 0) AS n_points, coalesce(n_cells, 0) AS n_cells,
       coalesce(peak, 0) AS peak_points, best_k
FROM ${dashboard_summary_job}
JOIN ${run_kpi_cards} USING (run_date, prediction)
JOIN ${personas} USING (run_date, prediction)
JOIN samples USING (run_date, prediction)
LEFT JOIN maps USING (run_date, prediction)
LEFT JOIN curves USING (run_date)
