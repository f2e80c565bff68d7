WITH numbers AS (
    SELECT coalesce(segment, -1) AS segment, feature, raw_value
    FROM ${scaled_features} LEFT JOIN ${current_segments} USING (customer_id)
    WHERE slot <= 10
), overall AS (
    SELECT feature,
           avg(raw_value) AS overall_mean,
           CASE WHEN min(raw_value) < max(raw_value) THEN stddev_samp(raw_value) END AS deviation
    FROM numbers
    GROUP BY feature
)
SELECT segment, feature, mean, overall_mean, (mean - overall_mean) / deviation AS contrast
FROM (SELECT segment, feature, avg(raw_value) AS mean FROM numbers GROUP BY segment, feature)
JOIN overall USING (feature)
