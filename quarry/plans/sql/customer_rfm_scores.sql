-- Buying customers rated from 1 to 5 by latest order, number of orders and units.
WITH orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
units AS (SELECT OrderId, sum(Quantity) AS units FROM sales GROUP BY 1),
bought AS (SELECT CustomerId, max("Date") AS last_order, count(*) AS orders, coalesce(sum(units), 0)::BIGINT AS units
  FROM orders LEFT JOIN units USING (OrderId) WHERE CustomerId IS NOT NULL AND "Date" IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY units) - 1) // count(*) OVER ())::INT AS units_score
FROM bought
