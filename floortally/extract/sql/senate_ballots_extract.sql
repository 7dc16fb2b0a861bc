-- uses: senate_block_extract
SELECT fetch_id, ballot_pos, pieces[1] AS ballot_name, pieces[2] AS vote
FROM (
    SELECT *, list_transform(string_split(line, ', '),
                             lambda piece: regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS pieces
    FROM (
        SELECT fetch_id, generate_subscripts(lines, 1) - 1 AS ballot_pos, unnest(lines) AS line
        FROM (
            SELECT *, list_filter(string_split(block, chr(10)), lambda line: regexp_matches(line, '[^\s\pZ]')) AS lines
            FROM senate_block_extract WHERE NOT contains(title, 'Unavailable')
        )
    )
)
