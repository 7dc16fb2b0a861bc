-- uses: unified_ballot_table
WITH terms AS (
    SELECT member_id, congress, chamber, count(*) AS ballots, list_sort(list_distinct(list(party))) AS parties
    FROM unified_ballot_table GROUP BY ALL
)
SELECT term.*, CASE
           WHEN term.congress = (SELECT min(congress) FROM terms WHERE chamber = term.chamber) THEN 'unknown'
           WHEN bool_or(other.congress = term.congress - 1 AND other.chamber = term.chamber) THEN 'stayed'
           WHEN bool_or(other.congress = term.congress - 1) THEN 'moved'
           WHEN bool_or(other.congress < term.congress) THEN 'returned' ELSE 'new' END AS arrival,
       CASE WHEN term.congress < (SELECT max(congress) FROM terms WHERE chamber = term.chamber)
            THEN NOT bool_or(other.congress = term.congress + 1 AND other.chamber = term.chamber) END AS departs
FROM terms term JOIN terms other USING (member_id)
GROUP BY term.member_id, term.congress, term.chamber, term.ballots, term.parties
