-- Every refined sale with the values looked up through its keys.
WITH sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1),
customers AS (
  SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone FROM bronze_customers WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST,
          City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1),
countries AS (
  SELECT Country, Region FROM bronze_countries WHERE Country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Country ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Currency DESC NULLS LAST, Name DESC NULLS LAST, Region DESC NULLS LAST) = 1)
SELECT s.SaleId, s.OrderId, s.ProductId, s.Quantity, o."Date" AS OrderDate, o.CustomerId, c.Country AS CustomerCountry,
       p.Name AS ProductName, p.ManufacturedCountry, r.Region
FROM sales s LEFT JOIN orders o ON s.OrderId = o.OrderId LEFT JOIN customers c ON o.CustomerId = c.CustomerId
LEFT JOIN products p ON s.ProductId = p.ProductId LEFT JOIN countries r ON p.ManufacturedCountry = r.Country
