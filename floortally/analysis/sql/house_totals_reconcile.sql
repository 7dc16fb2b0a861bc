-- uses: current_house_ballots
WITH cells AS (
    SELECT *, unnest(['yes', 'no', 'present', 'absent']) AS stance
    FROM (SELECT DISTINCT roll_call_id, fetch_id, unnest(['Democratic', 'Republican']) AS party
        FROM current_house_ballots)
), counts AS (
    SELECT fetch_id, CASE left(party, 1) WHEN 'D' THEN 'Democratic' WHEN 'R' THEN 'Republican' END AS party,
           CASE WHEN vote IN ('Yea', 'Aye', 'Yes') THEN 'yes' WHEN vote IN ('Nay', 'No') THEN 'no'
                WHEN vote = 'Present' THEN 'present' WHEN vote = 'Not Voting' THEN 'absent' ELSE 'other' END AS stance,
           count(*) AS ballots
    FROM current_house_ballots GROUP BY 1, 2, 3
), totals AS (
    SELECT * EXCLUDE (roll_call_id) FROM house_totals
    QUALIFY row_number() OVER (PARTITION BY fetch_id, party ORDER BY row_pos) = 1
)
SELECT roll_call_id, party, stance, fetch_id, coalesce(ballots, 0) AS counted,
       CASE stance WHEN 'yes' THEN coalesce(yeas, ayes) WHEN 'no' THEN coalesce(nays, noes)
                   WHEN 'present' THEN present ELSE not_voting END AS published,
       counted - published AS difference
FROM cells LEFT JOIN counts USING (fetch_id, party, stance) LEFT JOIN totals USING (fetch_id, party)
WHERE counted IS DISTINCT FROM published
