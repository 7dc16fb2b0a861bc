-- uses: house_page_rows
SELECT table_pos::INT AS table_pos, header, count(DISTINCT fetch_id) AS fetches, count(DISTINCT url) AS urls,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) FILTER (row_pos >= 0) AS data_rows, count(*) FILTER (len(cells) <> width) AS odd_rows
FROM house_page_rows JOIN (
    SELECT fetch_id, table_pos, len(cells) AS width,
           coalesce(array_to_string(list_transform(cells, lambda cell: cell.text), '|'), '') AS header
    FROM house_page_rows WHERE row_pos = -1
) USING (fetch_id, table_pos)
GROUP BY ALL
