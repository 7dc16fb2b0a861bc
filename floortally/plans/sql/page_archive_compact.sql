SELECT url, version_no, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS fetches, strlen(min(body)) AS body_bytes,
       sha256(min(body)) AS body_sha256
FROM (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id))::INT AS version_no
    FROM (
        SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
        FROM vote_pages WHERE http_status = 200 AND body IS NOT NULL
    )
)
GROUP BY url, version_no
