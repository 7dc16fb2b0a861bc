SELECT roll_call_id, member_id, fetch_id, fetched_at, lag(fetch_id) OVER in_order AS previous_fetch_id,
       lag(vote) OVER in_order AS old_vote, vote AS new_vote
FROM (
    SELECT *, regexp_extract(member_link, '[A-Z]\d{6}$') AS member_id FROM house_ballots WHERE member_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fetch_id, member_id ORDER BY ballot_pos) = 1
)
WINDOW in_order AS (PARTITION BY roll_call_id, member_id ORDER BY fetched_at, fetch_id)
QUALIFY previous_fetch_id IS NOT NULL AND old_vote IS DISTINCT FROM new_vote
