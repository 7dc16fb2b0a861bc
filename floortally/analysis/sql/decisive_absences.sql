-- uses: votes_with_party_line
SELECT roll_call_id, chamber, count(*) FILTER (stance = 'yes') AS yes_count,
       count(*) FILTER (stance = 'no') AS no_count,
       if(yes_count > no_count, 'yes', 'no') AS leader,
       count(party) FILTER (stance = 'absent' AND line = 'yes') AS absent_for_yes,
       count(party) FILTER (stance = 'absent' AND line = 'no') AS absent_for_no
FROM votes_with_party_line GROUP BY roll_call_id, chamber
HAVING (yes_count > no_count) <> (yes_count + absent_for_yes > no_count + absent_for_no)
