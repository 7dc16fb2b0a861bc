-- uses: house_member_votes
SELECT member_id, roll_call_id, lag(roll_call_id) OVER in_order AS previous_roll_call,
       lag(party) OVER in_order AS old_party, party AS new_party
FROM house_member_votes WHERE party IS NOT NULL
WINDOW in_order AS (PARTITION BY member_id ORDER BY vote_year, vote_number)
QUALIFY old_party <> new_party
