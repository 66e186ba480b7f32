-- Customer rows without any null.
SELECT * FROM bronze_customers WHERE CustomerId IS NOT NULL AND Email IS NOT NULL AND Name IS NOT NULL AND Active IS NOT NULL
  AND Address IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL AND Phone IS NOT NULL AND _batch_id IS NOT NULL
  AND _source_file IS NOT NULL AND _ingested_at IS NOT NULL
