-- uses: house_member_votes
SELECT roll_call_id, congress, vote_year, vote_number,
       coalesce(list(member_id ORDER BY member_id) FILTER (stance = 'yes'), []) AS yes_members,
       coalesce(list(member_id ORDER BY member_id) FILTER (stance = 'no'), []) AS no_members
FROM house_member_votes WHERE stance IN ('yes', 'no') GROUP BY ALL
