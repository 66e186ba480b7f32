-- Product count and weight statistics per manufacturing country.
WITH products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1)
SELECT ManufacturedCountry, count(*) AS products, min(WeightGrams) AS min_weight, max(WeightGrams) AS max_weight,
       avg(WeightGrams) AS avg_weight, CAST(sum(WeightGrams) AS BIGINT) AS total_weight FROM products GROUP BY 1
