SELECT fetched_at::DATE AS fetch_day,
       CASE WHEN starts_with(url, 'https://house.example/') THEN 'house'
            WHEN starts_with(url, 'https://senate.example/') THEN 'senate' ELSE 'other' END AS chamber,
       count(*) AS fetches, count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND coalesce(body, '') = '') AS empty_bodies,
       count(*) FILTER (stored_at > fetched_at + INTERVAL 24 HOURS) AS late,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM vote_pages GROUP BY ALL
