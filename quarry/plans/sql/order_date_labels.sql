-- Refined orders with month-year, month, year and week-based year labels.
WITH orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1)
SELECT OrderId, "Date", strftime("Date", '%b-%Y') AS month_year, strftime("Date", '%m') AS month, strftime("Date", '%Y') AS year,
       CAST(year("Date" + (7 - dayofweek("Date") - 1) * INTERVAL 1 DAY) AS INTEGER) AS week_year
FROM orders WHERE "Date" IS NOT NULL
