-- uses: current_senate_ballots, senate_name_keys
SELECT ballot.*, name_key AS cleaned_name
FROM current_senate_ballots ballot LEFT JOIN senate_name_keys ON kind = 'ballot_name' AND raw_name = ballot_name
