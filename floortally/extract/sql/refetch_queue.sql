-- uses: vote_manifest, page_lookup, page_quarantine, readable_pages, house_ballots_extract, house_totals_extract
WITH listed AS (
    SELECT fetch_id FROM house_ballots_extract UNION ALL SELECT fetch_id FROM page_quarantine WHERE row_pos >= 0
), endings AS (
    SELECT fetch_id, NOT regexp_matches(page, '(?i)</(body|html)>') AND if(
        starts_with(url, 'https://house.example/'), len(regexp_extract_all(page, '(?i)</table>')) < 2,
        NOT regexp_matches(page, '(?is)newspaperDisplay_3column.*contenttext.*</(span|div)>')) AS is_cut
    FROM readable_pages WHERE source = 'votes'
)
SELECT roll_call_id, url, requests, fetch_id,
       coalesce(nullif(status, 'ok'), problem, CASE
           WHEN is_cut THEN 'cut_short' WHEN coalesce(members, 0) < announced THEN 'fewer_than_announced' END) AS reason
FROM vote_manifest JOIN page_lookup USING (roll_call_id, url)
LEFT JOIN endings USING (fetch_id)
LEFT JOIN (SELECT fetch_id, reason AS problem FROM page_quarantine WHERE row_pos = -1) USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS members FROM listed GROUP BY ALL) USING (fetch_id)
LEFT JOIN (
    SELECT fetch_id, first(yes_count + no_count + present + not_voting ORDER BY row_pos) AS announced
    FROM house_totals_extract WHERE party = 'Total' GROUP BY ALL
) USING (fetch_id)
WHERE reason IS NOT NULL
