-- Markup characters that were written as entities wait as control characters until the tags are gone.
SELECT source, fetch_id, url, fetched_at, array_to_string(list_transform(
    string_split(regexp_replace(body, '(?s)<!--.*?(-->|$)', '<!>', 'g'), '&'),
    lambda piece, place: CASE
        WHEN place = 1 THEN piece
        ELSE coalesce(translate(CASE
            WHEN regexp_matches(piece, '^#[0-9]+;') THEN chr(regexp_extract(piece, '[0-9]+')::INT)
            WHEN regexp_matches(piece, '^#x[0-9a-fA-F]+;') THEN chr(('0' || regexp_extract(piece, 'x\w+'))::INT)
            ELSE MAP {'nbsp': chr(160), 'ndash': '–', 'eacute': 'é', 'amp': '&', 'quot': '"', 'lt': '<', 'gt': '>'}[
                regexp_extract(piece, '^(\w+);', 1)]
        END, '<>', chr(1) || chr(2)) || piece[instr(piece, ';') + 1:], '&' || piece)
    END), '') AS page
FROM (SELECT 'votes' AS source, * FROM vote_pages UNION ALL SELECT 'rosters', * FROM roster_pages)
WHERE http_status = 200 AND body IS NOT NULL
