-- uses: unified_ballot_table
SELECT (4 - bit_count(grouping(chamber, congress, party, state_code)))::INT AS depth, chamber, congress, party,
       state_code,
       count(*) AS ballots, count(DISTINCT member_id) AS members, count(DISTINCT roll_call_id) AS roll_calls,
       count(*) FILTER (stance = 'yes') AS yes_count, count(*) FILTER (stance = 'no') AS no_count,
       count(*) FILTER (stance = 'absent') AS absent_count
FROM (
    SELECT * REPLACE (coalesce(party, 'unknown') AS party, coalesce(state_code, 'unknown') AS state_code)
    FROM unified_ballot_table
)
GROUP BY ROLLUP (chamber, congress, party, state_code) HAVING ballots > 0
