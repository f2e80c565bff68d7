WITH bought AS (SELECT customer_id, sum(total_amount) AS paid FROM ${clean_sales} GROUP BY ALL),
taken_back AS (SELECT customer_id, sum(amount) AS refunded, count(*) AS n
               FROM ${returned_lines} GROUP BY ALL)
SELECT customer_id,
       coalesce(paid, 0)::DOUBLE AS gross,
       coalesce(refunded, 0)::DOUBLE AS returned,
       (coalesce(paid, 0) - coalesce(refunded, 0))::DOUBLE AS net,
       coalesce(n, 0) AS n_returns,
       returned / nullif(gross, 0) AS return_rate
FROM bought FULL JOIN taken_back USING (customer_id)
