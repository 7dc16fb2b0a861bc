-- uses: votes_with_party_line
SELECT roll_call_id, party, chamber, if(margin > 0, 'yes', 'no') AS leader, margin, count(*) AS defectors,
       list(member_id ORDER BY member_id) AS defector_ids
FROM (
    SELECT *, (sum(CASE stance WHEN 'yes' THEN 1 WHEN 'no' THEN -1 END)
        OVER (PARTITION BY roll_call_id))::BIGINT AS margin
    FROM votes_with_party_line
)
WHERE defects AND party IN ('D', 'R')
GROUP BY roll_call_id, party, chamber, margin, line
HAVING (margin > 0) <> (margin + if(line = 'yes', 2, -2) * defectors > 0)
