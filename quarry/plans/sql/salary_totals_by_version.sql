-- Live rows and total payroll at every version of the salary table.
WITH v AS (SELECT range AS version FROM range(0, (SELECT max(version) FROM salary_history) + 1)),
st AS (SELECT v.version, h.id, h.salary, h.deleted FROM v JOIN salary_history h ON h.version <= v.version
       QUALIFY row_number() OVER (PARTITION BY v.version, h.id ORDER BY h.version DESC) = 1)
SELECT v.version, count(st.id) FILTER (WHERE NOT st.deleted) AS live_rows,
       coalesce(sum(CAST(st.salary AS DOUBLE)) FILTER (WHERE NOT st.deleted), 0) AS total_salary
FROM v LEFT JOIN st ON v.version = st.version GROUP BY v.version
