-- uses: readable_pages
SELECT fetch_id, member_pos,
       regexp_extract_all(html, '(?is)<td\b[^>]*>(.*?)(?:</td|$)', 1) AS cells,
       replace(regexp_extract_all(html, '(?is)<a\b[^>]*?\shref=["'']?([^"''\s>]*)', 1)[1], '/members/',
           '') AS member_id,
       list_transform(
           [regexp_extract_all(html, '(?is)<span\b[^>]*\sdata-name[^>]*>(.*?)(?:</span|$)', 1)[1],
            regexp_extract_all(html, '(?is)<span\b[^>]*\sclass="(?:[^"]* )?name[ "][^>]*>(.*?)(?:</span|$)', 1)[1]],
           lambda span: regexp_replace(regexp_replace(span, '<[^>]*>', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
       ) AS names
FROM (
    SELECT fetch_id, generate_subscripts(lines, 1) - 2 AS member_pos, unnest(lines) AS html
    FROM (
        SELECT fetch_id, regexp_extract_all(
            regexp_extract(page, '(?is)<table\b[^>]*["''\s=]library-table["''\s>].*?(?:</table|$)'),
            '(?is)<tr\b.*?(?:</tr\s*>|$)') AS lines
        FROM readable_pages WHERE source = 'rosters' AND url = 'https://house.example/members'
    )
)
WHERE member_pos >= 0 AND len(cells) >= 4 AND member_id IS NOT NULL
