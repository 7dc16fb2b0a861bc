-- uses: house_member_votes
SELECT roll_call_id, vote.state_name, coalesce(state_code, '') AS state_code, count(*) AS members,
       count(*) FILTER (stance = 'yes') AS yes_count, count(*) FILTER (stance = 'no') AS no_count,
       CASE WHEN yes_count + no_count = 0 THEN 'none' WHEN yes_count = no_count THEN 'split'
            WHEN yes_count > no_count THEN 'yes' ELSE 'no' END AS delegation,
       (yes_count = 0) <> (no_count = 0) AS unanimous
FROM house_member_votes vote LEFT JOIN state_codes ON state_codes.state_name = upper(vote.state_name)
WHERE vote.state_name <> '' GROUP BY 1, 2, 3
