-- First available contact of each customer row.
SELECT CustomerId, coalesce(Email, Phone, 'no contact') AS contact FROM bronze_customers
