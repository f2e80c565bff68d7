SELECT run_date,
       prediction,
       country_group,
       n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY run_date, prediction) AS share_of_cluster,
       n_rows / sum(n_rows) OVER (PARTITION BY run_date, country_group) AS share_of_group,
       share_of_cluster * sum(n_rows) OVER (PARTITION BY run_date)
           / sum(n_rows) OVER (PARTITION BY run_date, country_group) AS lift
FROM (SELECT run_date, prediction, country_group, count(*) AS n_rows
      FROM segment_exports GROUP BY ALL)
