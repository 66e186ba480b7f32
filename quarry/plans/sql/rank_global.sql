-- All weighed refined products ranked by weight, heaviest first.
WITH products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1)
SELECT ProductId, WeightGrams,
       CAST(row_number() OVER (ORDER BY WeightGrams DESC, ProductId) AS INTEGER) AS row_number,
       CAST(rank() OVER (ORDER BY WeightGrams DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY WeightGrams DESC) AS INTEGER) AS dense_rank
FROM products WHERE WeightGrams IS NOT NULL
