-- The salary table as of 2026-01-13T00:00:00Z.
WITH s AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE changed_at <= TIMESTAMPTZ '2026-01-13 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted)
SELECT * FROM s
