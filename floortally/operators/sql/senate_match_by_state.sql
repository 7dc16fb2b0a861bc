-- uses: keyed_senate_ballots, keyed_senators
SELECT roll_call_id, ballot_pos, vote, count(DISTINCT candidate.member_id)::INT AS candidate_count,
       if(candidate_count = 1, first(candidate.member_id ORDER BY member_pos), NULL) AS member_id,
       if(candidate_count = 1, first(candidate.party ORDER BY member_pos), NULL) AS party,
       if(candidate_count = 1, first(candidate.state_code ORDER BY member_pos), NULL) AS state_code
FROM (
    SELECT roll_call_id, ballot_pos, vote, seat.*
    FROM keyed_senate_ballots ballot LEFT JOIN keyed_senators seat
      ON ballot.congress = seat.congress AND ballot.cleaned_name = seat.cleaned_name
     AND regexp_extract(ballot_name, '\([A-Z]-([A-Z]{2})\)', 1) IN ('', state_code)
    QUALIFY rank() OVER (PARTITION BY roll_call_id, ballot_pos ORDER BY tier) = 1
) candidate
GROUP BY roll_call_id, ballot_pos, vote
