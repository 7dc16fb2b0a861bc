-- uses: house_roster_compact, senate_roster_extract
SELECT member.*, fetched_at FROM (
    SELECT 'house' AS chamber, fetch_id, member_pos, member_id, full_name, party, state_name AS state, district
    FROM house_roster_compact
    UNION ALL
    SELECT 'senate', fetch_id, member_pos, member_id, full_name, party, state_code, NULL FROM senate_roster_extract
) member JOIN roster_pages USING (fetch_id)
