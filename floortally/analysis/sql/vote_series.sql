-- uses: roll_call_sides, roll_call_twins
WITH RECURSIVE reached AS (
    SELECT roll_call_id AS origin, vote_number, roll_call_id FROM roll_call_sides
    UNION
    SELECT origin, vote_number, twin_id FROM reached JOIN roll_call_twins USING (roll_call_id) WHERE are_neighbours
)
SELECT roll_call_id, arg_min(origin, vote_number) AS series_id, count(*) AS series_size FROM reached GROUP BY ALL
