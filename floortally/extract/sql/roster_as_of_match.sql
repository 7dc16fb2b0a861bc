-- uses: house_ballots_extract, house_roster_extract
WITH current AS (
    SELECT page.fetch_id, last(list.fetch_id ORDER BY list.fetched_at, list.fetch_id) AS roster_fetch_id
    FROM vote_pages page JOIN roster_pages list ON list.fetched_at <= page.fetched_at
    WHERE list.fetch_id IN (SELECT fetch_id FROM house_roster_extract)
    GROUP BY ALL
), seats AS (
    SELECT fetch_id AS roster_fetch_id, member_id, representative, district FROM house_roster_extract
    QUALIFY row_number() OVER (PARTITION BY fetch_id, member_id ORDER BY member_pos) = 1
)
SELECT fetch_id, ballot_pos, ballot_name, vote, member_id, roster_fetch_id, representative, district
FROM (SELECT * REPLACE (nullif(regexp_extract(member_id, '[A-Z]\d{6}$'), '') AS member_id) FROM house_ballots_extract)
LEFT JOIN current USING (fetch_id)
LEFT JOIN seats USING (roster_fetch_id, member_id)
