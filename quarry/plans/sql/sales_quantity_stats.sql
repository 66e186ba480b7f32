-- Count, min, max, average and sum of refined sale quantities.
WITH sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1)
SELECT count(*) AS sales, count(Quantity) AS quantities, min(Quantity) AS min_quantity, max(Quantity) AS max_quantity,
       avg(Quantity) AS avg_quantity, CAST(sum(Quantity) AS BIGINT) AS sum_quantity FROM sales
