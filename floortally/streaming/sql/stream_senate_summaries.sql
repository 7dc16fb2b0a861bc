-- uses: counted_senators, current_senate_ballots
SELECT roll_call_id, party, vote, fetch_id, count(*) AS members
FROM counted_senators JOIN (SELECT DISTINCT roll_call_id, fetch_id FROM current_senate_ballots) USING (roll_call_id)
WHERE party IS NOT NULL AND vote IS NOT NULL GROUP BY ALL
