-- Display labels of customer rows.
SELECT CustomerId, Name || ' <' || Email || '>' AS strict_label, concat_ws(' | ', Name, City, Country) AS loose_label,
       substr(Name, 1, 3) AS name_prefix FROM bronze_customers
