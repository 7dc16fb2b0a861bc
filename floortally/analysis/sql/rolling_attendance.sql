-- uses: senators_own_ballots
SELECT roll_call_id, member_id, count(*) OVER recent AS recent_ballots,
       count(*) FILTER (vote = 'Not Voting') OVER recent AS recent_missed, 1
           - recent_missed / recent_ballots AS attendance,
       count(*) FILTER (vote = 'Not Voting') OVER career AS career_missed
FROM senators_own_ballots
WINDOW career AS (PARTITION BY member_id ORDER BY congress, session_no, vote_number),
       recent AS (PARTITION BY member_id ORDER BY congress, session_no, vote_number ROWS 19 PRECEDING)
