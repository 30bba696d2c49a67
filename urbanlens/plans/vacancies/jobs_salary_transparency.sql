-- The ten companies that most often state a salary.
WITH c AS (
    SELECT company, count(*) AS ads, count(salary_avg) AS with_salary,
           CAST(count(salary_avg) AS DOUBLE) / count(*) AS rate
    FROM clean_vacancies WHERE company IS NOT NULL GROUP BY company
)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, company) AS INTEGER) AS rank, company, ads, with_salary, rate
FROM c ORDER BY rank LIMIT 10
