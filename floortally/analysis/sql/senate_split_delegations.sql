-- uses: current_senate_ballots
WITH ballots AS (
    SELECT *, regexp_extract(ballot_name, '\([A-Z]-[A-Z]{2}\)') AS bracket FROM current_senate_ballots
    WHERE bracket <> ''
    QUALIFY row_number() OVER (PARTITION BY roll_call_id, ballot_name ORDER BY ballot_pos) = 1
), pairs AS (
    SELECT congress, roll_call_id, bracket[4:5] AS state_code, count(DISTINCT bracket) = 1 AS same_party,
           count(DISTINCT vote) = 2 AS is_split
    FROM ballots WHERE vote IN ('Yea', 'Nay') GROUP BY ALL HAVING count(*) = 2
)
SELECT congress, state_code, same_party, count(*) AS paired_votes, count(*) FILTER (is_split) AS split_votes,
       split_votes / paired_votes AS split_rate
FROM pairs GROUP BY 1, 2, 3
