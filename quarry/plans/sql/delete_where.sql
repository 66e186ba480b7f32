-- The current salary table without salaries under 1500.
WITH cur AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE true
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted)
SELECT * FROM cur WHERE NOT coalesce(salary < 1500, false)
