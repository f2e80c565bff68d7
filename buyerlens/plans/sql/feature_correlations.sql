WITH names AS (
    SELECT unnest(range(11)) AS slot,
           unnest(['log_recency', 'log_frequency', 'log_monetary', 'log_tenure',
                   'log_product_diversity', 'log_total_quantity', 'avg_order_value',
                   'avg_days_between_purchases', 'is_returning',
                   'last_purchase_day_of_week', 'last_purchase_hour']) AS feature
), ranked AS (
    SELECT customer_id, country, slot, raw_value,
           rank() OVER (PARTITION BY slot ORDER BY rounded)
               + (count(*) OVER (PARTITION BY slot, rounded) - 1) / 2 AS mean_rank
    FROM (SELECT *, raw_value::VARCHAR::DECIMAL(30, 6) AS rounded
          FROM ${scaled_features} WHERE slot < 11)
), measured AS (
    SELECT a.slot AS slot_a, b.slot AS slot_b,
           CASE WHEN min(a.raw_value) < max(a.raw_value) AND min(b.raw_value) < max(b.raw_value)
                THEN corr(a.raw_value, b.raw_value) END AS pearson,
           CASE WHEN min(a.mean_rank) < max(a.mean_rank) AND min(b.mean_rank) < max(b.mean_rank)
                THEN corr(a.mean_rank, b.mean_rank) END AS spearman
    FROM ranked AS a JOIN ranked AS b USING (customer_id, country)
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, pearson, spearman
FROM names AS a
JOIN names AS b ON a.slot < b.slot
LEFT JOIN measured ON slot_a = a.slot AND slot_b = b.slot
