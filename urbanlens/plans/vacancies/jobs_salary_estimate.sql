-- Median salary of the closest group with at least five salaries.
WITH v AS (SELECT row_id, role_type, level, location, salary_uzs FROM clean_vacancies),
a AS (SELECT role_type, level, location, median(salary_uzs) AS m, count(*) AS n FROM v WHERE salary_uzs IS NOT NULL AND location IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
b AS (SELECT role_type, level, median(salary_uzs) AS m, count(*) AS n FROM v WHERE salary_uzs IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
c AS (SELECT role_type, median(salary_uzs) AS m, count(*) AS n FROM v WHERE salary_uzs IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT median(salary_uzs) AS m, count(salary_uzs) AS n FROM v)
SELECT v.row_id, v.role_type, v.level, v.location, coalesce(a.m, b.m, c.m, d.m) AS estimate_uzs,
    CASE WHEN a.n > 0 THEN 'location' WHEN b.n > 0 THEN 'level' WHEN c.n > 0 THEN 'role' ELSE 'all' END AS basis, coalesce(a.n, b.n, c.n, d.n) AS n
FROM v LEFT JOIN a USING (role_type, level, location) LEFT JOIN b USING (role_type, level) LEFT JOIN c USING (role_type) CROSS JOIN d
WHERE salary_uzs IS NULL
