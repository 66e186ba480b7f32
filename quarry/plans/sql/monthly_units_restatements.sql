-- Units per order month after every ingest batch, each refined from the rows known by then.
WITH batches AS (SELECT _batch_id AS b FROM bronze_sales UNION SELECT _batch_id FROM bronze_orders),
sales AS (
  SELECT b, OrderId, Quantity FROM bronze_sales JOIN batches ON _batch_id <= b
  QUALIFY row_number() OVER (PARTITION BY b, SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
orders AS (
  SELECT b, OrderId, date_trunc('month', CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE))::DATE AS month
  FROM bronze_orders JOIN batches ON _batch_id <= b
  QUALIFY row_number() OVER (PARTITION BY b, OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
units AS (SELECT b, month, sum(Quantity) AS u FROM sales JOIN orders USING (b, OrderId) WHERE month IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT b, month, coalesce(u, 0) AS u FROM batches CROSS JOIN (SELECT DISTINCT month FROM units) LEFT JOIN units USING (b, month)),
steps AS (SELECT b, month, coalesce(lag(u) OVER (PARTITION BY month ORDER BY b), 0) AS before, u FROM grid)
SELECT b AS batch_id, month, before::BIGINT AS units_before, u::BIGINT AS units_after, (u - before)::BIGINT AS change FROM steps WHERE u <> before
