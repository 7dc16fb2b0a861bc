-- uses: valid_requests
SELECT DISTINCT *, CASE
    WHEN coalesce(chamber, '') NOT IN ('house', 'senate') THEN 'unknown_chamber'
    WHEN coalesce(vote_number, 0) <= 0 THEN 'bad_vote_number'
    WHEN chamber = 'house' THEN 'bad_vote_year'
    WHEN coalesce(congress, 0) <= 0 THEN 'bad_congress'
    ELSE 'bad_session_no' END AS reason
FROM vote_requests ANTI JOIN valid_requests USING (request_id)
