WITH encoded AS (
    WITH sales AS (FROM ${combined_sales})
    SELECT *,
           if(country IN (SELECT country FROM ${country_groups} WHERE country_rank <= 10),
              country, 'Other') AS country_group
    FROM ${numeric_features}
    JOIN (SELECT DISTINCT customer_id, country FROM ${feed_sales}) USING (customer_id)
)
SELECT customer_id, country, slot, country_group, coalesce(raw_value / deviation, 0) AS scaled_value
FROM ${slot_values} LEFT JOIN ${slot_deviations} USING (slot)
