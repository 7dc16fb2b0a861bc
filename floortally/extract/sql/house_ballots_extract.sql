-- uses: house_page_rows
SELECT fetch_id, row_pos AS ballot_pos, tds[1].text AS ballot_name, replace(tds[1].link, '/Members/', '') AS member_id,
       tds[3].text AS party, tds[4].text AS state_name, tds[6].text AS vote
FROM (SELECT *, list_filter(cells, lambda cell: cell.is_data) AS tds FROM house_page_rows)
WHERE table_pos = 1 AND row_pos >= 0 AND len(tds) >= 6
