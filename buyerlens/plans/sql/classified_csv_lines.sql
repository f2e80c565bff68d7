WITH split AS (
    SELECT *,
           regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') AS is_well_formed,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
               AS fields
    FROM csv_lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
                THEN TRY_CAST(fields[4] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(fields[6], '[+-]?\d+(\.\d+)?')
                THEN fields[6]::DOUBLE END AS unit_price,
           CASE WHEN regexp_full_match(fields[7], '[+-]?\d+')
                THEN TRY_CAST(fields[7] AS BIGINT) END AS customer_id
    FROM split
)
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN trim(raw_text, ' ') = '' THEN 'blank'
            WHEN NOT is_well_formed THEN 'malformed'
            WHEN (fields[4] IS NOT NULL AND quantity IS NULL)
                 OR (fields[6] IS NOT NULL AND unit_price IS NULL)
                 OR (fields[7] IS NOT NULL AND customer_id IS NULL) THEN 'mistyped'
            ELSE 'good'
       END AS line_class
FROM typed
