-- Search-API requests with no successful attempt.
SELECT request_url, CAST(min(page) AS INTEGER) AS page, count(*) AS attempts, max(fetched_at) AS last_fetched_at
FROM api_pages
GROUP BY request_url
HAVING NOT coalesce(bool_or(status = 200 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'), false)
