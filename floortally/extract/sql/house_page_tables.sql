-- uses: readable_pages
SELECT fetch_id, url, fetched_at, generate_subscripts(tables, 1) - 1 AS table_pos, unnest(tables) AS html
FROM (
    SELECT *, regexp_extract_all(page, '(?is)<table\b.*?(?:</table|$)') AS tables
    FROM readable_pages WHERE source = 'votes' AND starts_with(url, 'https://house.example/')
)
