-- uses: votes_with_party_line
SELECT chamber, congress, party,
       (row_number() OVER (PARTITION BY chamber, congress, party ORDER BY count(*) DESC, member_id))::INT AS place,
       member_id, count(*) AS defections, count(*) FILTER (company = 1) AS lone_defections
FROM (
    SELECT *, count(*) OVER (PARTITION BY roll_call_id, party) AS company
    FROM votes_with_party_line WHERE defects AND party IN ('D', 'R')
)
GROUP BY chamber, congress, party, member_id
QUALIFY place <= 10
