WITH encoded AS (FROM ${customer_features})
SELECT slot, CASE WHEN min(raw_value) < max(raw_value) THEN stddev_samp(raw_value) END AS deviation
FROM ${slot_values}
GROUP BY slot
