-- uses: current_house_totals
WITH published AS (
    SELECT *, coalesce(yeas, ayes) AS yes_count, coalesce(nays, noes) AS no_count FROM current_house_totals
), figures AS (
    SELECT roll_call_id, party, unnest(['Yes', 'No', 'Not voting/present']) AS label,
           unnest([avg(yes_count), avg(no_count), avg(present + not_voting)]) AS figure
    FROM published WHERE row_pos NOT IN (2, 3) AND party <> '' GROUP BY roll_call_id, party
), lines AS (
    SELECT roll_call_id, label, coalesce(sum(figure), 0) AS all_parties,
           coalesce(sum(figure) FILTER (party = 'Democratic'), 0) AS democratic,
           coalesce(sum(figure) FILTER (party = 'Republican'), 0) AS republican
    FROM figures GROUP BY ALL
), winners AS (
    SELECT roll_call_id,
           if(max(all_parties) FILTER (label = 'Yes') > max(all_parties) FILTER (label = 'No'), 'Yes', 'No') AS winner
    FROM lines GROUP BY ALL
)
SELECT roll_call_id, label, label || if(label = winner, ' ✓', '') AS vote, democratic, republican,
       democratic + republican AS total, label = winner AS is_winner,
       (row_number() OVER (PARTITION BY roll_call_id ORDER BY total DESC, label))::INT AS sort_pos
FROM lines JOIN winners USING (roll_call_id)
