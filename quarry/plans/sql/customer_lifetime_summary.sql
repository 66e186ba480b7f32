-- Per refined customer: orders, sale lines, units, first and last order dates.
WITH customers AS (
  SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone FROM bronze_customers WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST,
          City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1),
orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1)
, po AS (SELECT o.CustomerId, o.OrderId, o."Date", (SELECT count(*) FROM sales s WHERE s.OrderId = o.OrderId) AS lines,
                (SELECT sum(s.Quantity) FROM sales s WHERE s.OrderId = o.OrderId) AS units FROM orders o WHERE o.CustomerId IS NOT NULL),
pc AS (SELECT CustomerId, count(*) AS orders, sum(lines) AS lines, sum(units) AS units, min("Date") AS first_order, max("Date") AS last_order
       FROM po GROUP BY CustomerId)
SELECT c.CustomerId, c.Active, c.Country, CAST(coalesce(pc.orders, 0) AS BIGINT) AS orders, CAST(coalesce(pc.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(pc.units, 0) AS BIGINT) AS units, pc.first_order, pc.last_order
FROM customers c LEFT JOIN pc ON c.CustomerId = pc.CustomerId
