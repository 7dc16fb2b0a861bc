-- uses: roll_call_sides
SELECT roll_call_id, min(roll_call_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       len(yes_members) AS yes_count, len(no_members) AS no_count
FROM roll_call_sides WINDOW alike AS (PARTITION BY yes_members, no_members)
QUALIFY group_size > 1
