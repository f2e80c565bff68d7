WITH declared(column_name, ordinal, data_type) AS (
    VALUES ('invoice_no', 1, 'string'), ('stock_code', 2, 'string'), ('description', 3, 'string'),
           ('quantity', 4, 'int'), ('invoice_date', 5, 'string'), ('unit_price', 6, 'double'),
           ('customer_id', 7, 'bigint'), ('country', 8, 'string')
), counts AS (
    SELECT count(*) AS n_rows,
           [count(invoice_no), count(stock_code), count(description), count(quantity),
            count(invoice_date), count(unit_price), count(customer_id), count(country)] AS n_filled,
           count(*) FILTER (isnan(unit_price)) AS n_nan_prices
    FROM invoice_lines
)
SELECT declared.*,
       n_rows,
       n_rows - n_filled[ordinal] AS n_null,
       if(column_name = 'unit_price', n_nan_prices, 0) AS n_nan,
       n_null + n_nan AS n_missing
FROM declared, counts
