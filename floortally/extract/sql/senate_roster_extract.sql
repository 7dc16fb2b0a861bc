-- A document counts as well-formed here if its root is closed, and only <officers> is known to nest members.
SELECT fetch_id, member_pos, nullif(texts[1], '') AS member_id, nullif(texts[2], '') AS full_name,
       nullif(texts[3], '') AS last_name, nullif(texts[4], '') AS first_name, nullif(texts[5], '') AS party,
       nullif(texts[6], '') AS state_code
FROM (
    SELECT *, list_transform(
        [regexp_extract_all(xml, '(?s)<bioguide_id(?:/>|>(.*?)</bioguide_id>)', 1)[1],
         regexp_extract_all(xml, '(?s)<member_full(?:/>|>(.*?)</member_full>)', 1)[1],
         regexp_extract_all(xml, '(?s)<last_name(?:/>|>(.*?)</last_name>)', 1)[1],
         regexp_extract_all(xml, '(?s)<first_name(?:/>|>(.*?)</first_name>)', 1)[1],
         regexp_extract_all(xml, '(?s)<party(?:/>|>(.*?)</party>)', 1)[1],
         regexp_extract_all(xml, '(?s)<state(?:/>|>(.*?)</state>)', 1)[1]],
        lambda text: regexp_replace(replace(text, '&amp;', '&'), '(?s)<!\[CDATA\[(.*?)\]\]>', '\1', 'g')) AS texts
    FROM (
        SELECT fetch_id, generate_subscripts(members, 1) - 1 AS member_pos, unnest(members) AS xml
        FROM (
            SELECT fetch_id, regexp_extract_all(
                regexp_replace(body, '(?s)<officers>.*?</officers>', '', 'g'), '(?s)<member>.*?</member>') AS members
            FROM roster_pages
            WHERE http_status = 200 AND url = 'https://senate.example/members.xml'
              AND regexp_matches(body, '</roster>\s*$')
        )
    )
)
WHERE list_count(texts) = 6
