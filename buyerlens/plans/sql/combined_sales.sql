-- History and feed, cleaned as one input.
WITH lines AS (FROM invoice_lines UNION ALL BY NAME FROM invoice_feed)
SELECT * FROM ${cleaned_lines}
