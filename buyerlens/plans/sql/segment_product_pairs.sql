WITH items AS (SELECT DISTINCT segment, customer_id, invoice_no, stock_code
               FROM ${segmented_sales}),
pairs AS (
    SELECT segment, a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS n_baskets
    FROM items AS a JOIN items AS b USING (segment, customer_id, invoice_no)
    WHERE a.stock_code < b.stock_code
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT segment,
       code_a,
       code_b,
       row_number() OVER (PARTITION BY segment ORDER BY n_baskets DESC, code_a, code_b)::INT
           AS pair_rank,
       n_baskets,
       n_baskets * n_all / (n_a * n_b) AS lift
FROM pairs
JOIN (SELECT segment, count(DISTINCT (customer_id, invoice_no)) AS n_all FROM items GROUP BY ALL)
    USING (segment)
JOIN (SELECT segment, stock_code AS code_a, count(*) AS n_a FROM items GROUP BY ALL)
    USING (segment, code_a)
JOIN (SELECT segment, stock_code AS code_b, count(*) AS n_b FROM items GROUP BY ALL)
    USING (segment, code_b)
QUALIFY pair_rank <= 50
