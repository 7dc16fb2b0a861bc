-- uses: counted_senators
SELECT roll_call_id, party, vote, count(*) AS members
FROM counted_senators WHERE party IS NOT NULL AND vote IS NOT NULL GROUP BY ALL
