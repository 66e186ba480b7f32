-- Per country, the refined products with the second-highest distinct weight.
WITH products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1)
, d AS (SELECT ManufacturedCountry, WeightGrams, dense_rank() OVER (PARTITION BY ManufacturedCountry ORDER BY WeightGrams DESC) AS dr
        FROM products WHERE ManufacturedCountry IS NOT NULL AND WeightGrams IS NOT NULL)
SELECT p.ManufacturedCountry, p.ProductId, p.WeightGrams FROM products p
JOIN (SELECT DISTINCT ManufacturedCountry, WeightGrams FROM d WHERE dr = 2) x
  ON p.ManufacturedCountry = x.ManufacturedCountry AND p.WeightGrams = x.WeightGrams
