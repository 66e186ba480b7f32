-- Large-quantity sale rows of the best-selling product.
SELECT * FROM bronze_sales WHERE Quantity > 15 AND ProductId = 400000001
