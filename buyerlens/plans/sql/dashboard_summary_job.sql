SELECT run_date,
       prediction,
       'Cluster ' || prediction AS cluster_label,
       count(*) AS number_of_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS share,
       avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary
FROM segment_exports
GROUP BY run_date, prediction
