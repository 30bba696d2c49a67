-- Count and share of vacancies per role type.
WITH c AS (SELECT role_type, count(*) AS count FROM clean_vacancies GROUP BY role_type)
SELECT CAST(row_number() OVER (ORDER BY count DESC, role_type) AS INTEGER) AS rank, role_type, count,
       100.0 * count / sum(count) OVER () AS pct
FROM c
