-- One row per landed file with entity, modification time, lines and bytes.
SELECT path, max(regexp_extract(path, 'landing/([^/]+)/', 1)) AS entity, max(modified_at) AS modified_at, count(*) AS lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes FROM landed_json GROUP BY path
