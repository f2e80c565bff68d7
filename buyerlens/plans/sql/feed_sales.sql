WITH lines AS (FROM invoice_feed)
SELECT * FROM ${cleaned_lines}
