WITH cells AS (
    SELECT file_id,
           unnest(fields) AS cell,
           unnest(['invoice_no', 'stock_code', 'description', 'quantity',
                   'invoice_date', 'unit_price', 'customer_id', 'country']) AS column_name,
           unnest(['string', 'string', 'string', 'int', 'string', 'double', 'bigint', 'string'])
               AS declared
    FROM ${classified_csv_lines}
    WHERE line_class IN ('good', 'mistyped')
)
SELECT file_id,
       column_name,
       count(cell) AS n_values,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                 AND count(TRY_CAST(cell AS INT)) = count(cell) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                 AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       inferred_type <> declared AS differs
FROM cells
GROUP BY file_id, column_name, declared
