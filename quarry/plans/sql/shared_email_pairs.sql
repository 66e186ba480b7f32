-- Pairs of refined customers whose e-mails agree after trimming and lower-casing.
WITH customers AS (
  SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone FROM bronze_customers WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST,
          City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1)
, k AS (SELECT CustomerId, lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS email FROM customers WHERE Email IS NOT NULL)
SELECT a.CustomerId AS customer_a, b.CustomerId AS customer_b, a.email FROM k a JOIN k b ON a.email = b.email AND a.CustomerId < b.CustomerId
