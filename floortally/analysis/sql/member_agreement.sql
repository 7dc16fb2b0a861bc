-- uses: house_member_votes
SELECT a.congress, a.member_id AS member_a, b.member_id AS member_b, count(*) AS shared_votes,
       count(*) FILTER (a.stance = b.stance) AS agreed_votes, agreed_votes / shared_votes AS agreement
FROM house_member_votes a JOIN house_member_votes b ON a.roll_call_id = b.roll_call_id AND a.member_id < b.member_id
WHERE a.stance IN ('yes', 'no') AND b.stance IN ('yes', 'no')
GROUP BY 1, 2, 3
