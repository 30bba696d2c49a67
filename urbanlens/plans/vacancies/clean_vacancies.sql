-- Deduplicated and enriched vacancy records.
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY title, company, location ORDER BY row_id) AS rn
        FROM vacancy_rows
    ) WHERE rn = 1
),
enriched AS (
    SELECT
        row_id,
        title,
        company,
        CASE WHEN regexp_replace(location, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'Акташ (Узбекистан)' THEN 'Акташ' ELSE regexp_replace(location, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS location,
        link,
        salary_from,
        salary_to,
        coalesce(currency, 'UZS') AS currency,
        CASE WHEN salary_from IS NOT NULL AND salary_to IS NOT NULL THEN (salary_from + salary_to) / 2
             ELSE coalesce(salary_from, salary_to) END AS salary_avg,
        CASE
            WHEN contains(lower(title), 'junior') OR contains(lower(title), 'intern') OR contains(lower(title), 'trainee') OR contains(lower(title), 'стажер') THEN 'Junior'
            WHEN contains(lower(title), 'senior') OR contains(lower(title), 'lead') OR contains(lower(title), 'старш') THEN 'Senior'
            WHEN contains(lower(title), 'middle') THEN 'Middle'
            ELSE 'Not specified' END AS level,
        CASE
            WHEN contains(lower(title), 'bi') OR contains(lower(title), 'business intelligence') THEN 'BI / Analytics'
            WHEN contains(lower(title), 'data scientist') OR contains(lower(title), 'data science') THEN 'Data Science'
            WHEN contains(lower(title), 'analyst') THEN 'Data Analyst'
            WHEN contains(lower(title), 'engineer') THEN 'Data Engineer'
            ELSE 'Other' END AS role_type
    FROM firsts
)
SELECT row_id, title, company, location, link, salary_from, salary_to, currency, salary_avg,
    salary_avg * CASE currency WHEN 'UZS' THEN 1.0 WHEN 'USD' THEN 12500.0 WHEN 'EUR' THEN 13500.0 ELSE 1.0 END AS salary_uzs,
    level, role_type
FROM enriched
