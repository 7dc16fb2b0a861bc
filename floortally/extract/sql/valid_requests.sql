SELECT DISTINCT request_id, requested_at, bucket_name, chamber,
       format('house-{}-{:03d}', vote_year, vote_number) AS roll_call_id,
       format('https://house.example/Votes/{}{:03d}?Page=2', vote_year, vote_number) AS url,
       format('house_vote_{}_vote_{:03d}', vote_year, vote_number) AS detail_stem
FROM vote_requests WHERE chamber = 'house' AND vote_number > 0 AND vote_year > 0
UNION ALL
SELECT DISTINCT request_id, requested_at, bucket_name, chamber,
       format('senate-{}-{}-{:05d}', congress, session_no, vote_number),
       format('https://senate.example/vote{0}{1}/vote_{0}_{1}_{2:05d}.htm', congress, session_no, vote_number),
       format('senate_vote_{}_{}_vote_{:05d}', congress, session_no, vote_number)
FROM vote_requests WHERE chamber = 'senate' AND vote_number > 0 AND congress > 0 AND session_no > 0
