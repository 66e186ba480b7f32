-- Product rows with their weight class.
SELECT ProductId, WeightGrams, CASE WHEN WeightGrams < 1000 THEN 'light' WHEN WeightGrams < 5000 THEN 'medium'
       WHEN WeightGrams >= 5000 THEN 'heavy' ELSE 'unknown' END AS weight_class FROM bronze_products
