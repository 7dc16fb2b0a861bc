-- uses: current_house_ballots
SELECT roll_call_id, ballot_pos, member_pos, coalesce(ballot_name, '') AS name,
       coalesce(representative, ballot_name, '') AS representative, coalesce(state_name, '') AS state,
       coalesce(district, '') AS district, coalesce(left(ballot.party, 1), '') AS party,
       coalesce(CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END, '') AS vote,
       member_pos IS NOT NULL AS matched
FROM current_house_ballots ballot LEFT JOIN house_roster seat
  ON ballot.congress = seat.congress AND replace(member_link, '/Members/', '') = replace(profile_link, '/members/', '')
