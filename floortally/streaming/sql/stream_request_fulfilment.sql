-- uses: valid_requests
SELECT request_id, roll_call_id, fetch_id, date_sub('second', requested_at, fetched_at) AS wait_seconds
FROM valid_requests request
LEFT JOIN (SELECT * FROM vote_pages WHERE http_status = 200 AND body IS NOT NULL) page
  ON request.url = page.url AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 60 MINUTES
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, fetch_id) = 1
