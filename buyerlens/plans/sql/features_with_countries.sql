-- The features of "sales" for each customer and country in "places".
WITH leading_countries AS (
    SELECT country FROM places GROUP BY country ORDER BY count(*) DESC, country LIMIT 10
)
SELECT *, if(country IN (FROM leading_countries), country, 'Other') AS country_group
FROM ${numeric_features} JOIN places USING (customer_id)
