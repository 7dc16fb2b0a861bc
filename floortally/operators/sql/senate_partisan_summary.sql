-- uses: counted_senators
WITH counted AS (
    SELECT * FROM counted_senators
), lines AS (
    SELECT roll_call_id, vote AS label, count(*) FILTER (party = 'D') AS democratic,
           count(*) FILTER (party = 'I') AS independent, count(*) FILTER (party = 'R') AS republican,
           count(*) FILTER (party NOT IN ('D', 'I', 'R')) AS other_parties,
           sum(CASE vote WHEN 'Yea' THEN count(*) WHEN 'Nay' THEN -count(*) END)
               OVER (PARTITION BY roll_call_id) AS margin
    FROM counted WHERE party IS NOT NULL AND vote IS NOT NULL GROUP BY roll_call_id, vote
)
SELECT roll_call_id, label, label || if(label = if(margin > 0, 'Yea', 'Nay'), ' ✓', '') AS vote,
       democratic, independent, republican, other_parties, label = if(margin > 0, 'Yea', 'Nay') AS is_winner,
       (row_number() OVER (PARTITION BY roll_call_id ORDER BY label DESC))::INT AS sort_pos
FROM lines
