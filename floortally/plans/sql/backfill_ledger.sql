-- uses: page_lookup, extracted_ballots
SELECT roll_call_id, fetch_id,
       CASE WHEN status <> 'ok' THEN status WHEN count(ballot_pos) > 0 THEN 'done' ELSE 'empty' END AS outcome,
       count(ballot_pos) AS ballots
FROM page_lookup LEFT JOIN extracted_ballots USING (fetch_id)
GROUP BY roll_call_id, fetch_id, status
