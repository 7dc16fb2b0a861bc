-- uses: page_lookup, senate_ballots_extract, senate_roster_extract, page_name_keys
WITH ballots AS (
    SELECT roll_call_id, ballot_pos, vote, name_key AS cleaned_name
    FROM page_lookup JOIN senate_ballots_extract USING (fetch_id)
    JOIN page_name_keys ON kind = 'ballot_name' AND raw_name = ballot_name
    WHERE status = 'ok'
), seats AS (
    SELECT seat.*, name_key AS cleaned_name, if(kind = 'full_name', 1, 2) AS tier
    FROM (
        SELECT senate_roster_extract.* FROM senate_roster_extract JOIN roster_pages USING (fetch_id)
        QUALIFY rank() OVER (ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ) seat
    JOIN page_name_keys ON (kind = 'full_name' AND raw_name = full_name)
        OR (kind = 'last_name' AND raw_name = last_name)
    WHERE member_id IS NOT NULL
)
SELECT roll_call_id, ballot_pos, member_pos, coalesce(tier, 2) AS match_tier, member_id, last_name, first_name,
       party, state_code, vote, cleaned_name
FROM ballots LEFT JOIN seats USING (cleaned_name)
QUALIFY rank() OVER (PARTITION BY roll_call_id, ballot_pos ORDER BY tier) = 1
