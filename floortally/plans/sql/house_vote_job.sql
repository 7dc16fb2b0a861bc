-- uses: page_lookup, house_ballots_extract, house_roster_extract
SELECT roll_call_id, ballot_pos, member_pos, ballot_name AS name,
       coalesce(representative, ballot_name) AS representative,
       state_name AS state, coalesce(district, '') AS district, left(party, 1) AS party,
       CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END AS vote
FROM page_lookup JOIN house_ballots_extract USING (fetch_id)
LEFT JOIN (
    SELECT member_id, member_pos, representative, district FROM house_roster_extract JOIN roster_pages USING (fetch_id)
    QUALIFY rank() OVER (ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (member_id)
WHERE status = 'ok'
