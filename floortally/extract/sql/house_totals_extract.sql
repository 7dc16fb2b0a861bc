-- uses: house_page_rows, known_totals_headers
SELECT fetch_id, row_pos, cells[list_position(words, 'Party')].text AS party,
       coalesce(counts[list_position(words, 'Yeas')], counts[list_position(words, 'Ayes')]) AS yes_count,
       coalesce(counts[list_position(words, 'Nays')], counts[list_position(words, 'Noes')]) AS no_count,
       counts[list_position(words, 'Present')] AS present,
       counts[list_position(words, 'Not Voting')] AS not_voting
FROM (
    SELECT *, list_transform(cells, lambda cell: CASE
        WHEN regexp_full_match(cell.text, '\d+|\d{1,3}(,\d{3})+') THEN try_cast(replace(cell.text, ',', '') AS BIGINT)
    END) AS counts
    FROM house_page_rows WHERE table_pos = 0 AND row_pos >= 0
) JOIN known_totals_headers USING (fetch_id)
