-- Bronze customers without the personal data of those whose latest row says that they are not active.
WITH latest AS (
  SELECT CustomerId, Active FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Email DESC NULLS LAST, Name DESC NULLS LAST, Active DESC NULLS LAST, Address DESC NULLS LAST,
          City DESC NULLS LAST, Country DESC NULLS LAST, Phone DESC NULLS LAST) = 1),
gone AS (SELECT CustomerId AS id FROM latest WHERE NOT Active)
SELECT CustomerId, CASE WHEN id IS NULL THEN Email END AS Email, CASE WHEN id IS NULL THEN Name END AS Name, Active,
       CASE WHEN id IS NULL THEN Address END AS Address, CASE WHEN id IS NULL THEN City END AS City, Country,
       CASE WHEN id IS NULL THEN Phone END AS Phone, _batch_id, _source_file, _ingested_at
FROM bronze_customers LEFT JOIN gone ON CustomerId = id
