WITH members AS (
    SELECT prediction, customer_id, country_group, recency, frequency, monetary
    FROM segment_exports
    WHERE run_date = (SELECT max(run_date) FROM segment_exports)
    QUALIFY row_number() OVER (PARTITION BY prediction, customer_id ORDER BY country_group) = 1
)
SELECT *,
       row_number() OVER (PARTITION BY prediction ORDER BY monetary DESC, customer_id) AS spend_rank
FROM members
