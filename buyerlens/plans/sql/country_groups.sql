WITH ranked AS (
    SELECT country,
           count(DISTINCT customer_id) AS n_customers,
           row_number() OVER (ORDER BY count(DISTINCT customer_id) DESC, country)::INT
               AS country_rank,
           if(country_rank <= 10, country, 'Other') AS country_group
    FROM ${clean_sales}
    GROUP BY country
), sized AS (
    SELECT *, sum(n_customers) OVER (PARTITION BY country_group)::BIGINT AS group_size FROM ranked
)
SELECT *, (dense_rank() OVER (ORDER BY group_size DESC, country_group) - 1)::INT AS group_index
FROM sized
