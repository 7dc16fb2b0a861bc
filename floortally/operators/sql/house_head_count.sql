-- uses: current_house_ballots
SELECT roll_call_id, count(*) AS total_members, count(*) FILTER (party LIKE 'D%') AS democrats,
       count(*) FILTER (party LIKE 'R%') AS republicans, count(*) FILTER (party LIKE 'I%') AS independents,
       count(*) FILTER (vote IN ('Yea', 'Aye', 'Yes')) AS yes_count,
       count(*) FILTER (vote IN ('Nay', 'No')) AS no_count, count(*) FILTER (vote = 'Not Voting') AS not_voting
FROM (
    SELECT * FROM current_house_ballots
    QUALIFY row_number() OVER (PARTITION BY roll_call_id, coalesce(ballot_name, '') ORDER BY ballot_pos) = 1
)
GROUP BY ALL
