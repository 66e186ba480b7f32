-- Bronze order rows of batch 7.
SELECT * FROM bronze_orders WHERE _batch_id = 7
