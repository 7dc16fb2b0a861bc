-- uses: house_page_tables, house_page_rows, known_totals_headers, senate_block_extract
SELECT * FROM (
    SELECT fetch_id, -1::BIGINT AS row_pos, url, CASE
        WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch_failed'
        WHEN starts_with(url, 'https://house.example/') THEN CASE
            WHEN fetch_id NOT IN (SELECT fetch_id FROM house_page_tables WHERE table_pos = 1) THEN 'no_ballot_table'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM known_totals_headers) THEN 'unknown_totals' END
        WHEN NOT starts_with(url, 'https://senate.example/') THEN 'unknown_url'
        WHEN title IS NULL THEN 'no_title'
        WHEN contains(title, 'Unavailable') THEN 'unavailable'
        WHEN block IS NULL THEN 'no_block'
    END AS reason
    FROM vote_pages LEFT JOIN senate_block_extract USING (fetch_id)
) WHERE reason IS NOT NULL
UNION ALL
SELECT fetch_id, row_pos, url, 'five_cells' FROM house_page_rows
WHERE table_pos = 1 AND row_pos >= 0 AND len(list_filter(cells, lambda cell: cell.is_data)) = 5
