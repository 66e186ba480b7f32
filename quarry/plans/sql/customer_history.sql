-- Periods in which a customer's attributes stayed the same, by ingest batch.
WITH states AS (
  SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone, _batch_id FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY CustomerId, _batch_id ORDER BY _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST, City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY CustomerId ORDER BY _batch_id)
  QUALIFY row_number() OVER w = 1 OR NOT (Email IS NOT DISTINCT FROM lag(Email) OVER w AND Name IS NOT DISTINCT FROM lag(Name) OVER w AND Active IS NOT DISTINCT FROM lag(Active) OVER w AND Address IS NOT DISTINCT FROM lag(Address) OVER w AND City IS NOT DISTINCT FROM lag(City) OVER w AND Country IS NOT DISTINCT FROM lag(Country) OVER w AND Phone IS NOT DISTINCT FROM lag(Phone) OVER w))
SELECT CustomerId, Email, Name, Active, Address, City, Country, Phone, _batch_id AS valid_from, lead(_batch_id) OVER w AS valid_to, lead(_batch_id) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY CustomerId ORDER BY _batch_id)
