WITH counts AS (
    SELECT customer_id, country, count(country) AS n
    FROM (SELECT DISTINCT * FROM invoice_lines WHERE customer_id IS NOT NULL)
    GROUP BY customer_id, country
)
SELECT customer_id,
       coalesce(first(country ORDER BY n DESC, country), 'Unknown') AS main_country,
       count(country) AS n_countries,
       max(n) / nullif(sum(n), 0) AS main_share
FROM counts
GROUP BY customer_id
