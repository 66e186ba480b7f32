-- Per country, the products on the most refined sale rows, ties kept.
WITH sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1)
, c AS (SELECT p.ManufacturedCountry, s.ProductId, count(*) AS sale_count FROM sales s JOIN products p ON s.ProductId = p.ProductId
        WHERE p.ManufacturedCountry IS NOT NULL GROUP BY 1, 2)
SELECT ManufacturedCountry, ProductId, sale_count FROM c
QUALIFY rank() OVER (PARTITION BY ManufacturedCountry ORDER BY sale_count DESC) = 1
