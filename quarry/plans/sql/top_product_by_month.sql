-- Per order month, the product names sold on the most refined sale rows, ties kept.
WITH sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
orders AS (
  SELECT OrderId, CustomerId,
         CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, "Date" DESC NULLS LAST) = 1),
products AS (
  SELECT ProductId, Name FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1),
m AS (
  SELECT strftime(o."Date", '%b-%Y') AS Order_MonthYear, p.Name, count(*) AS total_sales
  FROM sales s JOIN orders o ON s.OrderId = o.OrderId JOIN products p ON s.ProductId = p.ProductId
  WHERE o."Date" IS NOT NULL
  GROUP BY 1, 2)
SELECT Order_MonthYear, Name, CAST(total_sales AS BIGINT) AS total_sales FROM m
QUALIFY rank() OVER (PARTITION BY Order_MonthYear ORDER BY total_sales DESC) = 1
