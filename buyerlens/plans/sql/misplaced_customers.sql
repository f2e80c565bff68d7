SELECT customer_id, country_group, prediction, nearer_cluster,
       min(a) AS own_distance, min(b) AS nearer_distance
FROM ${export_silhouettes}
WHERE run_date = (SELECT max(run_date) FROM segment_exports) AND score < 0
GROUP BY ALL
