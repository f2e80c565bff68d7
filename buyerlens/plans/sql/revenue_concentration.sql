WITH spend AS (SELECT customer_id, sum(total_amount) AS spent
               FROM ${clean_sales} GROUP BY customer_id),
running AS (
    SELECT *, row_number() OVER so_far AS spend_rank,
           sum(spent) OVER so_far AS up_to, sum(spent) OVER () AS total
    FROM spend
    WINDOW so_far AS (ORDER BY spent DESC, customer_id::BIGINT)
)
SELECT customer_id,
       spent::DOUBLE AS monetary,
       spend_rank,
       up_to::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN (up_to - spent) * 100 < total * 80 THEN 'A'
            WHEN (up_to - spent) * 100 < total * 95 THEN 'B'
            ELSE 'C'
       END AS tier
FROM running
