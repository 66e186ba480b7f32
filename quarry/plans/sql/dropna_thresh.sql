-- Customer rows with at least ten non-null values.
SELECT * FROM (SELECT CustomerId, _batch_id, CAST((CustomerId IS NOT NULL)::INT + (Email IS NOT NULL)::INT + (Name IS NOT NULL)::INT + (Active IS NOT NULL)::INT
  + (Address IS NOT NULL)::INT + (City IS NOT NULL)::INT + (Country IS NOT NULL)::INT + (Phone IS NOT NULL)::INT
  + (_batch_id IS NOT NULL)::INT + (_source_file IS NOT NULL)::INT + (_ingested_at IS NOT NULL)::INT AS INTEGER) AS non_null FROM bronze_customers)
WHERE non_null >= 10
