-- Order rows of ingest batches 1 and 2.
SELECT OrderId, CustomerId, "Date" FROM bronze_orders WHERE _batch_id IN (1, 2)
