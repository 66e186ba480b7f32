-- One row per product and category path.
SELECT product_id, CAST(i - 1 AS INTEGER) AS position, string_split(category, '|')[i] AS category_path,
       string_split(category_id, '|')[i] AS category_id, string_split(string_split(category, '|')[i], '>')[1] AS top_level,
       CAST(len(string_split(string_split(category, '|')[i], '>')) AS INTEGER) AS depth
FROM product_feed, unnest(range(1, len(string_split(category, '|')) + 1)) AS t(i) WHERE category <> ''
UNION ALL
SELECT product_id, NULL, NULL, NULL, NULL, NULL FROM product_feed WHERE category = ''
