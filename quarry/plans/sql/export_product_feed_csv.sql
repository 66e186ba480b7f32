-- The product feed as read back from its CSV export (empty text reads as null).
SELECT product_id, nullif(sku, '') AS sku, nullif(name, '') AS name, nullif(description, '') AS description, price, retail_price,
       nullif(category, '') AS category, nullif(category_id, '') AS category_id, nullif(brand, '') AS brand,
       nullif(child_sku, '') AS child_sku, nullif(child_price, '') AS child_price, nullif(color_swatches, '') AS color_swatches,
       rating_avg, rating_count, inventory_count, nullif(date_created, '') AS date_created FROM product_feed
