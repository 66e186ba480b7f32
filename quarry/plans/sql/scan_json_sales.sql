-- Landed sales lines read as JSON with corrupt records kept.
SELECT CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN TRY_CAST(json_extract(line, '$.SaleId') AS BIGINT) END AS SaleId,
       CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN TRY_CAST(json_extract(line, '$.OrderId') AS BIGINT) END AS OrderId,
       CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN TRY_CAST(json_extract(line, '$.ProductId') AS BIGINT) END AS ProductId,
       CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN json_extract_string(line, '$.Quantity') END AS Quantity,
       CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN TRY_CAST(json_extract(line, '$.Discount') AS DOUBLE) END AS Discount,
       CASE WHEN NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN line END AS corrupt_record
FROM landed_json WHERE path LIKE 'landing/sales/%' AND NOT (regexp_replace(line, '^\s+|\s+$', '', 'g') = '')
