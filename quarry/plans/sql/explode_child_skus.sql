-- One row per product and child variant.
SELECT product_id, CAST(i - 1 AS INTEGER) AS position, string_split(child_sku, '|')[i] AS child_sku,
       CASE WHEN child_price <> '' THEN TRY_CAST(string_split(child_price, '|')[i] AS DOUBLE) END AS child_price
FROM product_feed, unnest(range(1, len(string_split(child_sku, '|')) + 1)) AS t(i) WHERE child_sku <> ''
