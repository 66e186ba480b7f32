-- Every refined customer with order count and first and last order dates.
WITH customers AS (
  SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone FROM bronze_customers WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST,
          City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1),
orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1)
SELECT c.CustomerId, c.Name, count(o.OrderId) AS order_count, min(o."Date") AS first_order, max(o."Date") AS last_order
FROM customers c LEFT JOIN orders o ON c.CustomerId = o.CustomerId GROUP BY c.CustomerId, c.Name
