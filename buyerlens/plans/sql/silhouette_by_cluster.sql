SELECT run_date,
       prediction,
       count(*) AS n_rows,
       avg(score) AS silhouette,
       sum(sum(score)) OVER whole_run / sum(count(*)) OVER whole_run AS run_silhouette
FROM ${export_silhouettes}
GROUP BY run_date, prediction
WINDOW whole_run AS (PARTITION BY run_date)
