-- uses: house_member_votes, senators_own_ballots
SELECT roll_call_id, member_id, 'house' AS chamber, congress, party, state_code, stance
FROM house_member_votes LEFT JOIN state_codes ON state_codes.state_name = upper(house_member_votes.state_name)
UNION ALL
SELECT roll_call_id, member_id, 'senate', congress, party, state_code,
       CASE WHEN vote IN ('Yea', 'Aye', 'Yes') THEN 'yes' WHEN vote IN ('Nay', 'No') THEN 'no'
            WHEN vote = 'Present' THEN 'present' WHEN vote = 'Not Voting' THEN 'absent' ELSE 'other' END
FROM senators_own_ballots
