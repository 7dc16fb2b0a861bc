SELECT DISTINCT fetch_id, ballot_pos, roll_call_id, ballot_name, vote,
       CASE WHEN coalesce(ballot_name, '') = '' THEN 'no_name' WHEN coalesce(vote, '') = '' THEN 'no_vote'
            ELSE 'accepted' END AS status
FROM senate_ballots
