-- Every level of the category paths, with distinct products, those in stock and the price range.
WITH paths AS (SELECT product_id, price, inventory_count, string_split(p, '>') AS levels
               FROM (SELECT product_id, price, inventory_count, unnest(string_split(category, '|')) AS p FROM product_feed) WHERE p <> ''),
     placed AS (SELECT product_id, price, inventory_count, levels, unnest(range(1, len(levels) + 1)) AS depth FROM paths)
SELECT array_to_string(levels[1:depth], '>') AS category, CASE WHEN depth > 1 THEN array_to_string(levels[1:depth - 1], '>') END AS parent,
       CAST(depth AS INTEGER) AS depth, count(DISTINCT product_id) AS products,
       count(DISTINCT CASE WHEN inventory_count > 0 THEN product_id END) AS in_stock, min(price) AS lowest_price, max(price) AS highest_price
FROM placed GROUP BY 1, 2, 3
