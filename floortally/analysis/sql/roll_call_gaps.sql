SELECT chamber, congress, period,
       lag(vote_number, 1, 0) OVER (PARTITION BY chamber, congress, period ORDER BY vote_number) + 1 AS first_missing,
       vote_number - 1 AS last_missing, vote_number - first_missing AS missing
FROM (
    SELECT 'house' AS chamber, congress, vote_year AS period, vote_number FROM house_ballots
    UNION SELECT 'senate', congress, session_no, vote_number FROM senate_ballots
)
WHERE vote_number > 0
QUALIFY missing > 0
