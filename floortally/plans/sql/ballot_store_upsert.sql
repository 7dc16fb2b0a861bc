-- uses: current_house_ballots
SELECT roll_call_id, ballot_pos, fetch_id, fetched_at, ballot_name, member_link, party, state_name, vote
FROM current_house_ballots
