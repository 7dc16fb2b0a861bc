-- uses: senate_vote_detail
SELECT * FROM senate_vote_detail
QUALIFY row_number() OVER (PARTITION BY roll_call_id, member_id ORDER BY match_tier, ballot_pos, member_pos) = 1
