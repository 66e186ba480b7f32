-- The current salary table with salaries under 2000 raised by 100.
WITH cur AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE true
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted)
SELECT id, name, CASE WHEN salary < 2000 THEN CAST(salary + 100 AS FLOAT) ELSE salary END AS salary FROM cur
