-- uses: house_member_votes
SELECT member_id, first(roll_call_id ORDER BY vote_year, vote_number) AS first_roll_call,
       last(roll_call_id ORDER BY vote_year, vote_number) AS last_roll_call, count(*) AS missed,
       bool_or(is_last) AS ongoing
FROM (
    SELECT *, count(*) FILTER (stance <> 'absent') OVER in_order AS attended, lead(stance)
           OVER in_order IS NULL AS is_last
    FROM house_member_votes WINDOW in_order AS (PARTITION BY member_id ORDER BY vote_year, vote_number)
)
WHERE stance = 'absent' GROUP BY member_id, attended HAVING missed >= 3
