-- uses: senate_match_by_state
SELECT * FROM senate_match_by_state
JOIN (SELECT DISTINCT roll_call_id, congress, session_no, vote_number FROM senate_ballots) USING (roll_call_id)
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY roll_call_id, member_id ORDER BY ballot_pos) = 1
