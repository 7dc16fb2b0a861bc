-- uses: current_house_ballots
SELECT roll_call_id, congress, vote_year, vote_number, regexp_extract(member_link, '[A-Z]\d{6}$') AS member_id,
       nullif(left(party, 1), '') AS party, state_name,
       CASE WHEN vote IN ('Yea', 'Aye', 'Yes') THEN 'yes' WHEN vote IN ('Nay', 'No') THEN 'no'
            WHEN vote = 'Present' THEN 'present' WHEN vote = 'Not Voting' THEN 'absent' ELSE 'other' END AS stance
FROM current_house_ballots WHERE member_id <> ''
QUALIFY row_number() OVER (PARTITION BY roll_call_id, member_id ORDER BY ballot_pos) = 1
