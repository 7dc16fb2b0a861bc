-- uses: house_page_tables
SELECT * EXCLUDE (html), list_transform(
    regexp_extract_all(html, '(?is)<t[dh]\b.*?(?:</t[dh]\s*>|$)'),
    lambda cell: {
        is_data: lower(cell[3]) = 'd',
        link: regexp_extract_all(cell, '(?is)<a\b[^>]*?\shref=["'']?([^"''\s>]*)', 1)[1],
        text: translate(regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                        chr(1) || chr(2), '<>')
    }) AS cells
FROM (
    SELECT fetch_id, url, fetched_at, table_pos, generate_subscripts(lines, 1) - 2 AS row_pos, unnest(lines) AS html
    FROM (SELECT *, regexp_extract_all(html, '(?is)<tr\b.*?(?:</tr\s*>|$)') AS lines FROM house_page_tables)
)
