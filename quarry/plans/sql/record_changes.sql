-- Inserted, updated and deleted salary rows between versions 150 and 300.
WITH a AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE version <= 150
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted),
b AS (
  SELECT id, name, salary FROM (
    SELECT * FROM salary_history WHERE version <= 300
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted)
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN b.id IS NULL THEN a.name ELSE b.name END AS name, CASE WHEN b.id IS NULL THEN a.salary ELSE b.salary END AS salary
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.name IS DISTINCT FROM b.name OR a.salary IS DISTINCT FROM b.salary
