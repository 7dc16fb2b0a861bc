-- uses: unified_ballot_table
SELECT *, (rank() OVER (PARTITION BY chamber, congress ORDER BY absence_rate DESC))::INT AS absence_rank
FROM (
    SELECT chamber, congress, member_id, count(*) AS roll_calls, count(*) FILTER (stance = 'yes') AS yes_count,
           count(*) FILTER (stance = 'no') AS no_count, count(*) FILTER (stance = 'present') AS present_count,
           count(*) FILTER (stance = 'absent') AS absent_count, count(*) FILTER (stance = 'other') AS other_count,
           absent_count / roll_calls AS absence_rate
    FROM unified_ballot_table GROUP BY chamber, congress, member_id
)
