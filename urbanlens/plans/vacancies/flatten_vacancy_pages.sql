-- One vacancy record per item of each stored API response.
SELECT
    page_id,
    CAST(pos - 1 AS INTEGER) AS position,
    it ->> '$.name' AS title,
    it -> '$.employer' ->> '$.name' AS company,
    it -> '$.area' ->> '$.name' AS location,
    it ->> '$.alternate_url' AS link,
    TRY_CAST(it -> '$.salary' ->> '$.from' AS DOUBLE) AS salary_from,
    TRY_CAST(it -> '$.salary' ->> '$.to' AS DOUBLE) AS salary_to,
    it -> '$.salary' ->> '$.currency' AS currency
FROM (
    SELECT page_id, unnest(items) AS it, generate_subscripts(items, 1) AS pos
    FROM (
        SELECT page_id, CAST(json_extract(body, '$.items') AS JSON[]) AS items
        FROM api_pages
        WHERE json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
    )
)
