-- Mean salary in sum per seniority level.
WITH m AS (SELECT level, avg(salary_uzs) AS mean_salary_uzs, count(salary_uzs) AS n FROM clean_vacancies GROUP BY level)
SELECT CAST(row_number() OVER (ORDER BY mean_salary_uzs DESC, level) AS INTEGER) AS rank, level, mean_salary_uzs, n
FROM m WHERE mean_salary_uzs IS NOT NULL
