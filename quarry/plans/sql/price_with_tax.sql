-- Feed products with a 12% tax and the taxed price.
SELECT product_id, price, price * 0.12 AS tax, price + price * 0.12 AS price_with_tax FROM product_feed
