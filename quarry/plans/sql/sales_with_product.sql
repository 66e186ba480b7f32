-- Every refined sale with its product's name and weight.
WITH products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1),
sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1)
SELECT s.SaleId, s.ProductId, s.Quantity, p.Name, p.WeightGrams FROM products p RIGHT JOIN sales s ON p.ProductId = s.ProductId
