-- uses: house_page_rows
SELECT fetch_id, list_transform(cells, lambda cell: cell.text) AS words
FROM house_page_rows
WHERE table_pos = 0 AND row_pos = -1 AND list_has_all(words, ['Party', 'Present', 'Not Voting'])
  AND list_has_any(words, ['Yeas', 'Ayes']) AND list_has_any(words, ['Nays', 'Noes'])
