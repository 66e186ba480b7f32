-- Sales of the best-selling product in ingest batches 10 to 20.
SELECT SaleId, Quantity, _batch_id FROM bronze_sales WHERE ProductId = 400000001 AND _batch_id BETWEEN 10 AND 20
