WITH totals AS (
    SELECT run_date, prediction,
           count(*) AS n,
           [sum(recency) * 10, sum(frequency) * 100,
            sum((monetary::VARCHAR::DECIMAL(28, 2) * 100)::HUGEINT)] AS units
    FROM segment_exports
    GROUP BY run_date, prediction
), rounded AS (
    SELECT *,
           [(u // n + (2 * (u % n) > n OR (2 * (u % n) = n AND (u // n) % 2 = 1))::INT)::BIGINT
            FOR u IN units] AS means
    FROM totals
)
SELECT run_date, prediction,
       'Cluster ' || prediction AS cluster_label,
       format('{:,}', n) AS customers_text,
       format('{}.{} days', means[1] // 10, means[1] % 10) AS recency_text,
       format('{}.{:02d} purchases', means[2] // 100, means[2] % 100) AS frequency_text,
       '$' || format('{:,}.{:02d}', means[3] // 100, means[3] % 100) AS monetary_text
FROM rounded
