-- Customer rows with missing attributes filled with defaults.
SELECT CustomerId, coalesce(Email, 'unknown') AS Email, coalesce(Name, 'unknown') AS Name, coalesce(Active, false) AS Active,
       coalesce(City, 'unknown') AS City, coalesce(Country, 'unknown') AS Country, coalesce(Phone, 'unknown') AS Phone FROM bronze_customers
