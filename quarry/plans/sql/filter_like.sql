-- Customer rows whose e-mail ends in '.test' (case-sensitive).
SELECT CustomerId, Email, _batch_id FROM bronze_customers WHERE Email LIKE '%.test'
