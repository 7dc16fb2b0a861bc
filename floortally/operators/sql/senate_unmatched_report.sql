-- uses: keyed_senate_ballots, keyed_senators
SELECT roll_call_id, ballot_pos, congress, ballot_name, cleaned_name, vote
FROM keyed_senate_ballots ANTI JOIN keyed_senators USING (congress, cleaned_name)
