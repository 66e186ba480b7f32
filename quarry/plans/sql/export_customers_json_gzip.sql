-- Refined customers as read back from their JSON export.
WITH customers AS (
  SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone FROM bronze_customers WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST,
          City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1)
SELECT * FROM customers
