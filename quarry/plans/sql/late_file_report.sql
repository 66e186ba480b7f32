-- Landed files ingested on a later day than their landing date.
WITH 
f AS (SELECT _source_file, _batch_id, _ingested_at FROM bronze_sales UNION ALL SELECT _source_file, _batch_id, _ingested_at FROM bronze_orders
        UNION ALL SELECT _source_file, _batch_id, _ingested_at FROM bronze_customers UNION ALL SELECT _source_file, _batch_id, _ingested_at FROM bronze_products
        UNION ALL SELECT _source_file, _batch_id, _ingested_at FROM bronze_countries),
g AS (SELECT _source_file AS source_file, regexp_extract(_source_file, 'landing/([^/]+)/', 1) AS entity,
             CAST(regexp_extract(_source_file, 'landing/[^/]+/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS landed_date,
             min(_batch_id) AS first_batch, count(*) AS rows, CAST(timezone('UTC', min(_ingested_at)) AS DATE) AS first_day FROM f GROUP BY 1)
SELECT source_file, entity, landed_date, first_batch, rows, CAST(first_day - landed_date AS INTEGER) AS days_late FROM g WHERE landed_date < first_day
