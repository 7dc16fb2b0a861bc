-- uses: house_member_rows
SELECT fetch_id, member_pos, member_id, names[1] AS full_name, left(texts[2], 1) AS party,
       split_part(texts[3], ' (', 1) AS state_name, texts[4] AS district
FROM (
    SELECT *, list_transform(cells, lambda cell:
        regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS texts
    FROM house_member_rows
)
WHERE names[1] IS NOT NULL AND texts[2] <> ''
