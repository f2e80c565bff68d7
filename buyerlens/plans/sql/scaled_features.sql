WITH encoded AS (FROM ${customer_features})
SELECT customer_id, country, slot, feature, raw_value,
       coalesce(raw_value / deviation, 0) AS scaled_value
FROM ${slot_values} JOIN ${slot_deviations} USING (slot)
