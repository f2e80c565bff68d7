SELECT file_id,
       bool_or(line_no = 1 AND regexp_replace(raw_text, '^\x{FEFF}', '')
           = 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country')
           AS header_ok,
       count(*) AS n_lines,
       count(*) FILTER (line_class = 'blank') AS n_blank,
       count(*) FILTER (line_class = 'malformed') AS n_malformed,
       count(*) FILTER (line_class = 'mistyped') AS n_mistyped,
       count(*) FILTER (line_class = 'good') AS n_good,
       min(line_no) FILTER (line_class IN ('malformed', 'mistyped')) AS first_bad_line
FROM ${classified_csv_lines}
GROUP BY file_id
