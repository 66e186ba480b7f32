-- The salary table as of version 200.
WITH s AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE version <= 200
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted)
SELECT * FROM s
