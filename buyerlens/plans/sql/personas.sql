WITH means AS (
    SELECT run_date, prediction, count(*) AS n_rows, avg(recency) AS r, avg(frequency) AS f,
           round(avg(monetary::DECIMAL(30, 8))::DOUBLE, 9) AS m
    FROM segment_exports
    GROUP BY run_date, prediction
), scores AS (
    SELECT run_date, own.prediction, own.n_rows,
           count(*) FILTER (other.r > own.r) / greatest(count(*) - 1, 1) AS recency_score,
           count(*) FILTER (other.f < own.f) / greatest(count(*) - 1, 1) AS frequency_score,
           count(*) FILTER (other.m < own.m) / greatest(count(*) - 1, 1) AS monetary_score
    FROM means AS own JOIN means AS other USING (run_date)
    GROUP BY ALL
)
SELECT *,
       coalesce((SELECT arg_min(persona, rule_order)
                 FROM persona_rules
                 WHERE recency_score BETWEEN coalesce(min_recency_score, 0)
                       AND coalesce(max_recency_score, 1)
                   AND frequency_score BETWEEN coalesce(min_frequency_score, 0)
                       AND coalesce(max_frequency_score, 1)
                   AND monetary_score BETWEEN coalesce(min_monetary_score, 0)
                       AND coalesce(max_monetary_score, 1)),
                'Unassigned') AS persona
FROM scores
