-- uses: vote_manifest, extracted_ballots, listed_members, page_name_keys
WITH chosen AS (
    SELECT roll_call_id, chamber, last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM vote_manifest wanted
    JOIN vote_pages page ON regexp_replace(wanted.url, '\?Page=2$', '') = regexp_replace(page.url, '\?Page=2$', '')
    WHERE http_status = 200 AND body IS NOT NULL GROUP BY ALL
), ballots AS (
    SELECT roll_call_id, chamber, ballot_pos, ballot_name, vote, name_key AS cleaned_name
    FROM chosen JOIN extracted_ballots USING (fetch_id)
    JOIN page_name_keys ON kind = 'full_name'
     AND raw_name = if(chamber = 'house', regexp_replace(ballot_name, '(?s)(,| \().*', ''), ballot_name)
), seats AS (
    SELECT seat.*, name_key AS cleaned_name
    FROM (
        SELECT * FROM listed_members QUALIFY rank()
               OVER (PARTITION BY chamber ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ) seat
    JOIN page_name_keys ON kind = 'full_name'
     AND raw_name = if(chamber = 'house', regexp_replace(full_name, '(?s)(,| \().*', ''), full_name)
)
SELECT roll_call_id, ballot_pos, member_pos, chamber, ballot_name, vote, cleaned_name, member_id, full_name, party,
       state, district,
       count(DISTINCT [member_id]) OVER (PARTITION BY roll_call_id) = if(chamber = 'house', 435, 100) AS size_ok
FROM ballots LEFT JOIN seats USING (chamber, cleaned_name)
