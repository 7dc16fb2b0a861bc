-- uses: senate_vote_detail, senate_head_count
SELECT roll_call_id, member_id, total_members, count(*) AS matched_rows, count(DISTINCT ballot_pos) AS ballots
FROM senate_vote_detail JOIN senate_head_count USING (roll_call_id)
WHERE NOT size_ok AND member_id IS NOT NULL
GROUP BY ALL
