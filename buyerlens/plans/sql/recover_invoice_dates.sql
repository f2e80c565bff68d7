WITH texts AS (
    SELECT invoice_date, count(*) AS n_lines, trim(invoice_date, ' ') AS trimmed
    FROM invoice_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY invoice_date
), tried AS (
    SELECT *,
           CASE WHEN regexp_full_match(trimmed, '\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):\d\d')
                THEN try_strptime(regexp_replace(trimmed, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
           END AS short_year,
           CASE WHEN regexp_full_match(trimmed, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d')
                     AND NOT contains(trimmed, '0000')
                THEN try_strptime(trimmed, '%m/%d/%Y %H:%M')
           END AS long_year,
           CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                     AND NOT contains(trimmed, '0000')
                THEN try_strptime(trimmed, '%Y-%m-%d %H:%M:%S')
           END AS iso
    FROM texts
)
SELECT invoice_date,
       n_lines,
       CASE WHEN short_year IS NOT NULL THEN 'M/d/yy H:mm'
            WHEN long_year IS NOT NULL THEN 'M/d/yyyy H:mm'
            WHEN iso IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
       END AS matched_format,
       coalesce(short_year, long_year, iso) AS parsed_at
FROM tried
