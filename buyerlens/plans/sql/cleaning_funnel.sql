WITH lines AS (FROM invoice_lines),
parsed AS (FROM ${parsed_lines}),
once AS (SELECT DISTINCT * FROM parsed WHERE is_complete),
stages(stage_no, stage, n_rows, n_customers) AS (
    SELECT 1, 'raw', count(*), count(DISTINCT customer_id) FROM parsed
    UNION ALL
    SELECT 2, 'complete', count(*), count(DISTINCT customer_id) FROM parsed WHERE is_complete
    UNION ALL
    SELECT 3, 'distinct', count(*), count(DISTINCT customer_id) FROM once
    UNION ALL
    SELECT 4, 'positive', count(*), count(DISTINCT customer_id) FROM once WHERE is_positive
    UNION ALL
    SELECT 5, 'typed', count(*), count(DISTINCT customer_id)
    FROM once WHERE is_positive AND is_readable
)
SELECT stage_no, stage, n_rows,
       coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped, n_customers
FROM stages
