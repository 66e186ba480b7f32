-- All bronze sale rows.
SELECT * FROM bronze_sales
