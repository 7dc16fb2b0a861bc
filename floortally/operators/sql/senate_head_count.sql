-- uses: counted_senators
SELECT roll_call_id, count(*) AS total_members, count(*) = 100 AS size_ok,
       if(size_ok, count(*) FILTER (party IN ('D', 'I')), NULL) AS democrats_and_independents,
       if(size_ok, count(*) FILTER (party = 'R'), NULL) AS republicans,
       if(size_ok, count(*) FILTER (vote = 'Yea'), NULL) AS yea_count,
       if(size_ok, count(*) FILTER (vote = 'Nay'), NULL) AS nay_count,
       if(size_ok, count(*) FILTER (vote = 'Not Voting'), NULL) AS not_voting
FROM counted_senators GROUP BY roll_call_id
