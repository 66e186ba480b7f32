-- Average units per refined order for each customer.
WITH orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1)
, v AS (SELECT o.OrderId, o.CustomerId, coalesce((SELECT sum(s.Quantity) FROM sales s WHERE s.OrderId = o.OrderId), 0) AS units
        FROM orders o WHERE o.CustomerId IS NOT NULL)
SELECT CustomerId, count(*) AS order_count, avg(CAST(units AS DOUBLE)) AS avg_order_value FROM v GROUP BY CustomerId
