-- uses: senate_ballots_extract
SELECT url, first(fetch_id ORDER BY fetched_at, fetch_id) FILTER (size <> 100) AS first_wrong_fetch_id,
       count(*) FILTER (size <> 100) AS wrong_fetches, last(fetch_id ORDER BY fetched_at, fetch_id) AS latest_fetch_id,
       last(size ORDER BY fetched_at, fetch_id) AS latest_size, latest_size <> 100 AS is_open
FROM (SELECT fetch_id, count(DISTINCT ballot_name) AS size FROM senate_ballots_extract GROUP BY ALL)
JOIN vote_pages USING (fetch_id)
GROUP BY url HAVING wrong_fetches > 0
