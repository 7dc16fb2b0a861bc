-- uses: valid_requests
SELECT roll_call_id, chamber, url, detail_stem,
       regexp_replace(detail_stem, 'vote', 'partisan_summary') AS summary_stem, count(*) AS requests
FROM valid_requests GROUP BY ALL
