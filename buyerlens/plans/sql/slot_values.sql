-- The unscaled slots of the feature rows in "encoded", under the country groups of the history.
WITH slots AS (
    SELECT list(country_group ORDER BY group_index) AS names
    FROM (SELECT DISTINCT country_group, group_index FROM ${country_groups})
), vectors AS (
    SELECT customer_id,
           country,
           country_group,
           ['log_recency', 'log_frequency', 'log_monetary', 'log_tenure', 'log_product_diversity',
            'log_total_quantity', 'avg_order_value', 'avg_days_between_purchases', 'is_returning',
            'last_purchase_day_of_week', 'last_purchase_hour']
               || ['country_group=' || name FOR name IN coalesce(names, [])] AS features,
           [log_recency, log_frequency, log_monetary, log_tenure, log_product_diversity,
            log_total_quantity, avg_order_value, avg_days_between_purchases, is_returning,
            last_purchase_day_of_week, last_purchase_hour]
               || [(name = country_group)::DOUBLE FOR name IN coalesce(names, [])] AS vector
    FROM encoded, slots
)
SELECT customer_id, country, country_group, unnest(range(len(vector)))::INT AS slot,
       unnest(features) AS feature, unnest(vector) AS raw_value
FROM vectors
