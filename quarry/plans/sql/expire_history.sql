-- Salary history kept for versions from 300 on.
SELECT * FROM salary_history WHERE version > 300
UNION ALL
SELECT * FROM (SELECT * FROM salary_history WHERE version <= 300 QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1) WHERE NOT deleted
