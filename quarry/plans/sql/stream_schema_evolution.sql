-- Per landed entity and key: first landing date and lines carrying it.
WITH k AS (
  SELECT DISTINCT path, line_number, regexp_extract(path, 'landing/([^/]+)/', 1) AS entity,
         CAST(regexp_extract(path, 'landing/[^/]+/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS day,
         upper(key[1]) || key[2:] AS column_name
  FROM (SELECT *, unnest(json_keys(line)) AS key FROM landed_json WHERE (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)))
SELECT entity, column_name, min(day) AS first_seen, count(*) AS lines FROM k GROUP BY 1, 2
