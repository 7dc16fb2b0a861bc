-- uses: house_ballots_extract
SELECT fetch_id, ballot_pos, ballot_name, vote FROM house_ballots_extract
