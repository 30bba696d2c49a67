-- Per company, groups of equal vacancy content stored under more than one link.
WITH g AS (
    SELECT company, count(DISTINCT link) AS links
    FROM vacancy_rows
    GROUP BY title, company, location, salary_from, salary_to, currency
)
SELECT company, count(*) AS groups, CAST(sum(links - 1) AS BIGINT) AS extra_links
FROM g WHERE links > 1 GROUP BY company
