-- uses: unified_ballot_table
SELECT roll_call_id, chamber, congress,
       count(*) FILTER (party = 'D' AND stance = 'yes') AS d_yes,
       count(*) FILTER (party = 'D' AND stance = 'no') AS d_no,
       count(*) FILTER (party = 'R' AND stance = 'yes') AS r_yes,
       count(*) FILTER (party = 'R' AND stance = 'no') AS r_no,
       abs(d_yes - d_no) / nullif(d_yes + d_no, 0) AS d_cohesion,
       abs(r_yes - r_no) / nullif(r_yes + r_no, 0) AS r_cohesion,
       CASE WHEN d_yes = d_no OR r_yes = r_no THEN 'no_line' WHEN (d_yes > d_no) <> (r_yes > r_no) THEN 'party_line'
            WHEN d_yes + r_yes = 0 OR d_no + r_no = 0 THEN 'unanimous' ELSE 'bipartisan' END AS kind
FROM unified_ballot_table GROUP BY roll_call_id, chamber, congress
