-- Rows, distinct rows, copies and distinct keys per bronze table and batch.
SELECT 'bronze_sales' AS table_name, _batch_id AS batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copies,
       count(DISTINCT SaleId) AS distinct_keys FROM (SELECT *, count(*) AS n FROM bronze_sales GROUP BY ALL) GROUP BY _batch_id
UNION ALL
SELECT 'bronze_orders' AS table_name, _batch_id AS batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copies,
       count(DISTINCT OrderId) AS distinct_keys FROM (SELECT *, count(*) AS n FROM bronze_orders GROUP BY ALL) GROUP BY _batch_id
UNION ALL
SELECT 'bronze_customers' AS table_name, _batch_id AS batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copies,
       count(DISTINCT CustomerId) AS distinct_keys FROM (SELECT *, count(*) AS n FROM bronze_customers GROUP BY ALL) GROUP BY _batch_id
UNION ALL
SELECT 'bronze_products' AS table_name, _batch_id AS batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copies,
       count(DISTINCT ProductId) AS distinct_keys FROM (SELECT *, count(*) AS n FROM bronze_products GROUP BY ALL) GROUP BY _batch_id
UNION ALL
SELECT 'bronze_countries' AS table_name, _batch_id AS batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copies,
       count(DISTINCT Country) AS distinct_keys FROM (SELECT *, count(*) AS n FROM bronze_countries GROUP BY ALL) GROUP BY _batch_id
