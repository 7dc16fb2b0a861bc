-- uses: house_member_votes
SELECT congress, member_id, count(*) AS ballots, count(*) FILTER (stance = 'yes') AS yes_count,
       count(*) FILTER (stance = 'no') AS no_count, count(*) FILTER (stance = 'absent') AS absent_count
FROM house_member_votes GROUP BY ALL
