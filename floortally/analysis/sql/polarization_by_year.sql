-- uses: house_member_votes
WITH shares AS (
    SELECT vote_year, roll_call_id, avg((stance = 'yes')::INT) FILTER (party = 'D') AS d,
           avg((stance = 'yes')::INT) FILTER (party = 'R') AS r
    FROM house_member_votes WHERE stance IN ('yes', 'no') GROUP BY ALL
), yearly AS (
    SELECT vote_year, count(*) AS roll_calls, count(*) FILTER (least(d, r) < 0.5 AND greatest(d, r) > 0.5) AS opposed,
           avg(abs(d - r)) AS mean_gap, median(abs(d - r)) AS median_gap
    FROM shares WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY ALL
)
SELECT yearly.*, yearly.mean_gap - earlier.mean_gap AS gap_change
FROM yearly LEFT JOIN yearly earlier ON earlier.vote_year = yearly.vote_year - 1
