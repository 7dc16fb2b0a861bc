-- uses: keyed_senate_ballots, keyed_senators
SELECT roll_call_id, ballot_pos, member_pos, coalesce(tier, 2) AS match_tier, member_id, last_name, first_name,
       party, state_code, vote, cleaned_name
FROM keyed_senate_ballots LEFT JOIN keyed_senators USING (congress, cleaned_name)
QUALIFY rank() OVER (PARTITION BY roll_call_id, ballot_pos ORDER BY tier) = 1
