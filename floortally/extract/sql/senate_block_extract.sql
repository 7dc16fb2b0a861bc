-- uses: readable_pages
SELECT fetch_id,
       regexp_replace(regexp_replace(title, '<[^>]*>', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS title,
       translate(regexp_replace(block, '<[^>]*>', '', 'g'), chr(1) || chr(2), '<>') AS block
FROM (
    SELECT fetch_id, regexp_extract_all(page, '(?is)<title\b[^>]*>(.*?)(?:</title|$)', 1)[1] AS title,
           regexp_extract_all(
               regexp_extract(page, '(?is)<div\b[^>]*["''\s=]newspaperDisplay_3column["''\s>].*?(?:</div>|$)'),
               '(?is)<span\b[^>]*["''\s=]contenttext\b[^>]*>(.*?)(?:</span|$)', 1)[1] AS block
    FROM readable_pages WHERE source = 'votes' AND starts_with(url, 'https://senate.example/')
)
