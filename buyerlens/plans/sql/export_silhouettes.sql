WITH points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, run_date AS run,
           [ln(1 + recency), ln(1 + frequency), ln(1 + monetary)] AS point
    FROM segment_exports
)
SELECT * FROM ${pairwise_silhouettes}
