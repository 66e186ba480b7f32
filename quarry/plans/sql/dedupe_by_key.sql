-- The smallest bronze row per order id.
SELECT * FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY CustomerId NULLS FIRST, "Date" NULLS FIRST,
       _batch_id NULLS FIRST, _source_file NULLS FIRST, _ingested_at NULLS FIRST) = 1
