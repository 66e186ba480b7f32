-- Street line, locality, town and postal part of customer addresses.
SELECT CustomerId, street_line, locality_line,
       split_part(locality_line, ', ', 1) AS town,
       CASE WHEN strpos(locality_line, ', ') > 0 THEN substr(locality_line, strpos(locality_line, ', ') + 2) END AS postal_part
FROM (SELECT CustomerId, string_split_regex(Address, '\r?\n')[1] AS street_line, string_split_regex(Address, '\r?\n')[2] AS locality_line FROM bronze_customers)
