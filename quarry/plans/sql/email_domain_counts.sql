-- Customers and rows per e-mail domain.
SELECT lower(regexp_replace(split_part(Email, '@', -1), '^\s+|\s+$', '', 'g')) AS domain, count(DISTINCT CustomerId) AS customers, count(*) AS rows
FROM bronze_customers WHERE Email IS NOT NULL GROUP BY 1
