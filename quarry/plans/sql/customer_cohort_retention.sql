-- Share of each monthly cohort that ordered in each later month.
WITH orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
active AS (SELECT DISTINCT CustomerId, date_trunc('month', "Date")::DATE AS month FROM orders WHERE CustomerId IS NOT NULL AND "Date" IS NOT NULL),
first AS (SELECT CustomerId, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS customers, any_value(cohort_size) AS cohort_size,
       count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM active JOIN first USING (CustomerId) JOIN sizes USING (cohort_month) GROUP BY 1, 2
