-- Sales that differ between the refinement of all batches and the one without batch 26.
WITH old AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales 
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
new AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE _batch_id <> 26
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1)
SELECT old.SaleId, CASE WHEN new.SaleId IS NULL THEN 'removed' ELSE 'reverted' END AS action, new.OrderId, new.ProductId, new.Quantity
FROM old LEFT JOIN new ON old.SaleId = new.SaleId
WHERE new.SaleId IS NULL OR old.OrderId IS DISTINCT FROM new.OrderId OR old.ProductId IS DISTINCT FROM new.ProductId
   OR old.Quantity IS DISTINCT FROM new.Quantity
