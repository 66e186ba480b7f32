-- New and updated keys per entity and ingest batch.
SELECT 'sales' AS entity, b._batch_id AS batch_id, b.rows,
       (SELECT count(DISTINCT k.SaleId) FROM bronze_sales k WHERE k._batch_id = b._batch_id AND k.SaleId IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bronze_sales e WHERE e.SaleId = k.SaleId AND e._batch_id < k._batch_id)) AS new_keys,
       (SELECT count(DISTINCT k.SaleId) FROM bronze_sales k WHERE k._batch_id = b._batch_id AND k.SaleId IS NOT NULL
          AND EXISTS (SELECT 1 FROM bronze_sales e WHERE e.SaleId = k.SaleId AND e._batch_id < k._batch_id)) AS updated_keys
FROM (SELECT _batch_id, count(*) AS rows FROM bronze_sales GROUP BY _batch_id) b
UNION ALL
SELECT 'orders' AS entity, b._batch_id AS batch_id, b.rows,
       (SELECT count(DISTINCT k.OrderId) FROM bronze_orders k WHERE k._batch_id = b._batch_id AND k.OrderId IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bronze_orders e WHERE e.OrderId = k.OrderId AND e._batch_id < k._batch_id)) AS new_keys,
       (SELECT count(DISTINCT k.OrderId) FROM bronze_orders k WHERE k._batch_id = b._batch_id AND k.OrderId IS NOT NULL
          AND EXISTS (SELECT 1 FROM bronze_orders e WHERE e.OrderId = k.OrderId AND e._batch_id < k._batch_id)) AS updated_keys
FROM (SELECT _batch_id, count(*) AS rows FROM bronze_orders GROUP BY _batch_id) b
UNION ALL
SELECT 'customers' AS entity, b._batch_id AS batch_id, b.rows,
       (SELECT count(DISTINCT k.CustomerId) FROM bronze_customers k WHERE k._batch_id = b._batch_id AND k.CustomerId IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bronze_customers e WHERE e.CustomerId = k.CustomerId AND e._batch_id < k._batch_id)) AS new_keys,
       (SELECT count(DISTINCT k.CustomerId) FROM bronze_customers k WHERE k._batch_id = b._batch_id AND k.CustomerId IS NOT NULL
          AND EXISTS (SELECT 1 FROM bronze_customers e WHERE e.CustomerId = k.CustomerId AND e._batch_id < k._batch_id)) AS updated_keys
FROM (SELECT _batch_id, count(*) AS rows FROM bronze_customers GROUP BY _batch_id) b
UNION ALL
SELECT 'products' AS entity, b._batch_id AS batch_id, b.rows,
       (SELECT count(DISTINCT k.ProductId) FROM bronze_products k WHERE k._batch_id = b._batch_id AND k.ProductId IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bronze_products e WHERE e.ProductId = k.ProductId AND e._batch_id < k._batch_id)) AS new_keys,
       (SELECT count(DISTINCT k.ProductId) FROM bronze_products k WHERE k._batch_id = b._batch_id AND k.ProductId IS NOT NULL
          AND EXISTS (SELECT 1 FROM bronze_products e WHERE e.ProductId = k.ProductId AND e._batch_id < k._batch_id)) AS updated_keys
FROM (SELECT _batch_id, count(*) AS rows FROM bronze_products GROUP BY _batch_id) b
