-- uses: senate_vote_detail
SELECT format('senate_vote_{}_{}_vote_{:05d}', congress, session_no, vote_number) AS stem,
       (row_number() OVER (PARTITION BY roll_call_id ORDER BY match_tier, ballot_pos, member_pos)
           - 1)::INT AS record_pos,
       member_id AS id, last_name, first_name, party, state_code AS state, vote, cleaned_name
FROM senate_vote_detail
JOIN (SELECT DISTINCT roll_call_id, congress, session_no, vote_number FROM senate_ballots) USING (roll_call_id)
