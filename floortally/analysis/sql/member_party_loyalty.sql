-- uses: votes_with_party_line, party_unity_votes
SELECT congress, member_id, party, count(*) AS unity_votes, count(*) FILTER (stance = line) AS with_party,
       with_party / unity_votes AS loyalty
FROM votes_with_party_line
WHERE chamber = 'house' AND party IN ('D', 'R') AND stance IN ('yes', 'no')
  AND roll_call_id IN (SELECT roll_call_id FROM party_unity_votes WHERE kind = 'party_line')
GROUP BY congress, member_id, party
