WITH rescued AS (
    WITH lines AS (SELECT * REPLACE ('' AS description)
                   FROM invoice_lines WHERE description IS NULL)
    FROM ${cleaned_lines}
)
SELECT rescued.* REPLACE (usual.description AS description)
FROM rescued LEFT JOIN ${product_descriptions} AS usual USING (stock_code)
