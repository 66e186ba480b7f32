-- Bronze order rows stacked on landed order lines.
SELECT OrderId, CustomerId, "Date" FROM bronze_orders UNION ALL SELECT TRY_CAST(coalesce(json_extract_string(line, '$."OrderId"'), json_extract_string(line, '$."orderId"')) AS BIGINT) AS OrderId, TRY_CAST(coalesce(json_extract_string(line, '$."CustomerId"'), json_extract_string(line, '$."customerId"')) AS BIGINT) AS CustomerId,
       coalesce(json_extract_string(line, '$."Date"'), json_extract_string(line, '$."date"')) AS "Date" FROM landed_json WHERE path LIKE 'landing/orders/%' AND (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
