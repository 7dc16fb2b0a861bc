SELECT DISTINCT fetch_id, ballot_pos, roll_call_id, replace(member_link, '/Members/', '') AS member_id,
       CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END AS vote_clean,
       left(party, 1) AS party_letter, string_split(ballot_name, ' (')[1] AS name_clean
FROM house_ballots
