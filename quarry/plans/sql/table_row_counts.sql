-- Row counts of the raw tables.
SELECT 'bronze_sales' AS table_name, count(*) AS rows FROM bronze_sales UNION ALL SELECT 'bronze_orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze_customers', count(*) FROM bronze_customers UNION ALL SELECT 'bronze_products', count(*) FROM bronze_products
UNION ALL SELECT 'bronze_countries', count(*) FROM bronze_countries UNION ALL SELECT 'landed_json', count(*) FROM landed_json
UNION ALL SELECT 'book_changes', count(*) FROM book_changes UNION ALL SELECT 'customer_profiles', count(*) FROM customer_profiles
UNION ALL SELECT 'daily_prices', count(*) FROM daily_prices UNION ALL SELECT 'product_feed', count(*) FROM product_feed
UNION ALL SELECT 'salary_history', count(*) FROM salary_history
