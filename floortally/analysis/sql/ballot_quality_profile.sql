SELECT chamber, congress, sum(copies)::BIGINT AS raw_rows, count(DISTINCT roll_call_id) AS roll_calls,
       count(DISTINCT fetch_id) AS fetches, count(*) AS ballots, raw_rows - ballots AS repeated_rows,
       count(*) FILTER (age > 1) AS superseded, count(*) FILTER (stored_at > fetched_at + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (coalesce(ballot_name, '') = '') AS blank_names,
       count(*) FILTER (coalesce(vote, '') = '') AS blank_votes,
       count(*) FILTER (vote NOT IN ('', 'Yea', 'Aye', 'Yes', 'Nay', 'No', 'Present', 'Not Voting')) AS unknown_votes
FROM (
    SELECT *, rank() OVER (PARTITION BY chamber, roll_call_id ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM (
        SELECT 'house' AS chamber, *, count(*) AS copies FROM house_ballots GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'senate' AS chamber, *, count(*) AS copies FROM senate_ballots GROUP BY ALL
    )
)
GROUP BY chamber, congress
