-- uses: house_ballots_extract, senate_ballots_extract, senate_roster_extract, page_name_keys
WITH house AS (
    SELECT regexp_replace(url, '.*/(\d{4})(\d+).*', 'house-\1-\2') AS roll_call_id, ballot_pos,
           nullif(regexp_extract(ballot.member_id, '[A-Z]\d{6}$'), '') AS member_id, 'house' AS chamber,
           (roll_call_id[7:10]::INT - 1787) // 2 AS congress, nullif(left(party, 1), '') AS party, state_code, vote
    FROM house_ballots_extract ballot JOIN vote_pages USING (fetch_id)
    LEFT JOIN state_codes ON state_codes.state_name = upper(ballot.state_name)
    QUALIFY rank() OVER (PARTITION BY roll_call_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), senate_pages AS (
    SELECT regexp_replace(url, '.*_(\d+)_(\d+)_(\d+)\.htm', 'senate-\1-\2-\3') AS roll_call_id, fetch_id, fetched_at
    FROM vote_pages WHERE http_status = 200
), lists AS (
    SELECT fetch_id AS list_id, fetched_at AS listed_at FROM roster_pages SEMI JOIN senate_roster_extract USING (fetch_id)
), days AS (
    SELECT roll_call_id, coalesce(
        last(list_id ORDER BY listed_at, list_id), (SELECT first(list_id ORDER BY listed_at, list_id) FROM lists)
    ) AS list_id
    FROM (SELECT roll_call_id, min(fetched_at) AS first_fetched_at FROM senate_pages GROUP BY ALL)
    LEFT JOIN (SELECT roll_call_id, last(voted_at ORDER BY entry_id) AS voted_at FROM roll_call_journal GROUP BY ALL)
        USING (roll_call_id)
    LEFT JOIN lists ON listed_at <= coalesce(voted_at, first_fetched_at)
    GROUP BY roll_call_id
), named AS (
    SELECT roll_call_id, list_id, ballot_pos, split_part(roll_call_id, '-', 2)::INT AS congress, vote, name_key,
           nullif(regexp_extract(ballot_name, '\(([A-Z])-[A-Z]{2}\)', 1), '') AS ballot_party,
           regexp_extract(ballot_name, '\([A-Z]-([A-Z]{2})\)', 1) AS ballot_state
    FROM senate_ballots_extract JOIN senate_pages USING (fetch_id) JOIN days USING (roll_call_id)
    JOIN page_name_keys ON kind = 'ballot_name' AND raw_name = ballot_name
    QUALIFY rank() OVER (PARTITION BY roll_call_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), seats AS (
    SELECT list_id AS own_list_id, listed_at, (listed_at, list_id, member_pos) AS member_pos, member_id, party,
           state_code, kind, name_key
    FROM senate_roster_extract JOIN lists ON list_id = fetch_id
    JOIN page_name_keys ON raw_name = CASE kind WHEN 'full_name' THEN full_name WHEN 'last_name' THEN last_name END
    WHERE member_id IS NOT NULL
), senate AS (
    SELECT roll_call_id, ballot_pos, min(member_id), 'senate', congress,
           coalesce(ballot_party, first(party ORDER BY member_pos)), first(state_code ORDER BY member_pos), vote
    FROM (
        SELECT * FROM named JOIN seats USING (name_key)
        WHERE ballot_state IN ('', state_code) AND (own_list_id = list_id OR (year(listed_at) - 1787) // 2 = congress)
        QUALIFY rank() OVER (PARTITION BY roll_call_id, ballot_pos ORDER BY own_list_id <> list_id, kind) = 1
    )
    GROUP BY roll_call_id, ballot_pos, congress, ballot_party, vote HAVING count(DISTINCT member_id) = 1
)
SELECT roll_call_id, member_id, chamber, congress, party, state_code,
       CASE WHEN vote IN ('Yea', 'Aye', 'Yes') THEN 'yes' WHEN vote IN ('Nay', 'No') THEN 'no'
            WHEN vote = 'Present' THEN 'present' WHEN vote = 'Not Voting' THEN 'absent' ELSE 'other' END AS stance
FROM (SELECT * FROM house UNION ALL SELECT * FROM senate) WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY roll_call_id, member_id ORDER BY ballot_pos) = 1
