-- Index pages 1 to 20 of each address, search pages 0 to 29 of each search.
SELECT 'rentals' AS collector, CAST(p AS INTEGER) AS page, CASE WHEN p = 1 THEN address ELSE address || '?page=' || p END AS url
FROM (SELECT DISTINCT split_part(url, '?', 1) AS address FROM ad_pages WHERE kind = 'index'), range(1, 21) t(p)
UNION ALL
SELECT 'vacancies', CAST(p AS INTEGER), address || '?area=' || area || '&professional_role=' || role || '&page=' || p || '&per_page=100'
FROM (
    SELECT DISTINCT split_part(request_url, '?', 1) AS address, regexp_extract(request_url, '[?&]area=([^&]*)', 1) AS area,
        regexp_extract(request_url, '[?&]professional_role=([^&]*)', 1) AS role
    FROM api_pages
), range(0, 30) t(p)
WHERE area <> '' AND role <> ''
