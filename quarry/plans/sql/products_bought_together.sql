-- Pairs of product names in the same order, and their lift over chance.
WITH sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1),
baskets AS (SELECT DISTINCT s.OrderId, p.Name FROM sales s JOIN products p USING (ProductId) WHERE s.OrderId IS NOT NULL AND p.Name IS NOT NULL),
held AS (SELECT Name, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.Name AS name_a, b.Name AS name_b, count(*) AS n FROM baskets a JOIN baskets b ON a.OrderId = b.OrderId AND a.Name < b.Name GROUP BY 1, 2)
SELECT name_a, name_b, a.n AS baskets_a, b.n AS baskets_b, pairs.n AS baskets_both,
       pairs.n::DOUBLE * (SELECT count(DISTINCT OrderId) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN held a ON a.Name = name_a JOIN held b ON b.Name = name_b
