-- First ingestion of each landed orders file in UTC and New York time.
SELECT _source_file AS source_file, min(_ingested_at) AS ingested_utc,
       CAST(timezone('America/New_York', min(_ingested_at)) AS TIMESTAMP) AS new_york_time FROM bronze_orders GROUP BY 1
