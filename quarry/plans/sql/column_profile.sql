-- Rows, nulls, different values and rows of the most frequent value of every bronze column.
WITH cells AS (
  SELECT 'bronze_sales' AS table_name, name AS column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_sales) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'bronze_orders' AS table_name, name AS column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_orders) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'bronze_customers' AS table_name, name AS column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_customers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'bronze_products' AS table_name, name AS column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_products) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT 'bronze_countries' AS table_name, name AS column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_countries) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))),
counts AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts GROUP BY 1, 2
