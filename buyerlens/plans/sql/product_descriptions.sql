WITH wordings AS (
    SELECT stock_code, description, count(*) AS n, regexp_matches(description, '[a-z0-9]') AS usable
    FROM ${clean_sales}
    GROUP BY stock_code, description
)
SELECT stock_code,
       first(description ORDER BY n DESC, description) FILTER (usable) AS description,
       count(*) FILTER (usable) AS n_wordings,
       sum(n)::BIGINT AS n_lines,
       coalesce(max(n) FILTER (usable), 0) AS n_agreeing
FROM wordings
GROUP BY stock_code
