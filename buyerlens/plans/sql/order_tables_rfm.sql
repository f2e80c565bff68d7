WITH kept AS (
    SELECT *,
           round(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(24, 2))
                 * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(4, 2))), 2) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
      AND isfinite(l_quantity) AND l_quantity > 0
      AND l_extendedprice > 0 AND l_extendedprice < 1e16
      AND l_discount BETWEEN 0 AND 1
)
SELECT o_custkey::VARCHAR AS customer_id,
       ((SELECT max(o_orderdate)::DATE FROM kept) - max(o_orderdate)::DATE)::INT AS recency,
       count(DISTINCT o_orderkey) AS frequency,
       sum(amount)::DOUBLE AS monetary,
       count(DISTINCT l_partkey) AS product_diversity,
       coalesce(n_name, 'Unknown') AS country
FROM kept
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
GROUP BY o_custkey, n_name
