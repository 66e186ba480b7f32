-- Customer rows whose Email and Country are present.
SELECT CustomerId, Email, Country, Phone FROM bronze_customers WHERE Email IS NOT NULL AND Country IS NOT NULL
