SELECT url, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS fetches,
       count(body) FILTER (http_status = 200) AS good_fetches,
       count(DISTINCT body) FILTER (http_status = 200) AS distinct_bodies
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY fetched_at) AS session_no
    FROM (
        SELECT *, fetched_at > lag(fetched_at)
               OVER (PARTITION BY url ORDER BY fetched_at) + INTERVAL 30 MINUTES AS after_gap
        FROM vote_pages
    )
)
GROUP BY url, session_no
