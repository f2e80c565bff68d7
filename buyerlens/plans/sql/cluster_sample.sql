SELECT run_date,
       prediction,
       row_number() OVER (PARTITION BY run_date, prediction
                          ORDER BY customer_id, country_group)::INT AS sample_no,
       customer_id, recency, frequency, monetary, country_group
FROM segment_exports
QUALIFY sample_no <= 10
