WITH lines AS (FROM invoice_lines)
SELECT * FROM ${cleaned_lines}
