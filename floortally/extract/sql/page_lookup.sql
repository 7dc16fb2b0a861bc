-- uses: vote_manifest, senate_block_extract
SELECT roll_call_id, url, coalesce(fetches, 0) AS fetches, fetch_id,
       CASE WHEN fetches IS NULL THEN 'missing' WHEN fetch_id IS NULL THEN 'failed'
            WHEN contains(title, 'Unavailable') THEN 'unavailable' ELSE 'ok' END AS status
FROM vote_manifest
LEFT JOIN (
    SELECT url, count(*) AS fetches,
           last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (http_status = 200 AND body IS NOT NULL) AS fetch_id
    FROM vote_pages GROUP BY url
) USING (url)
LEFT JOIN senate_block_extract USING (fetch_id)
