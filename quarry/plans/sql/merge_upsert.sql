-- Later salary changes merged into the table as of version 300.
WITH t AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE version <= 300
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted)
, s AS (SELECT id, name, salary FROM salary_history WHERE version > 300 AND NOT deleted
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)
SELECT coalesce(t.id, s.id) AS id, CASE WHEN s.id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.id IS NOT NULL THEN s.salary ELSE t.salary END AS salary,
       CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM t FULL OUTER JOIN s ON t.id = s.id
