-- One line per salary table version.
SELECT version, max(changed_at) AS changed_at, max(operation) AS operation, count(*) FILTER (WHERE NOT deleted) AS rows_written,
       count(*) FILTER (WHERE deleted) AS rows_deleted, count(DISTINCT id) AS ids FROM salary_history GROUP BY version
