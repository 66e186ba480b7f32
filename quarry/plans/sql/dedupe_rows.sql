-- Each distinct bronze order row once.
SELECT DISTINCT * FROM bronze_orders
