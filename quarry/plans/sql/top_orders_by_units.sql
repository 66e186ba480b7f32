-- The ten refined orders with the most units; ties by the smaller order id.
WITH sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1)
SELECT OrderId, CAST(sum(Quantity) AS BIGINT) AS units, count(*) AS lines FROM sales WHERE OrderId IS NOT NULL
GROUP BY OrderId HAVING sum(Quantity) IS NOT NULL ORDER BY units DESC, OrderId LIMIT 10
