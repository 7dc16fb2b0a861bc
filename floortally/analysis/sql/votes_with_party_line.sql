-- uses: unified_ballot_table
SELECT *, CASE sign(sum(CASE stance WHEN 'yes' THEN 1 WHEN 'no' THEN -1 END) OVER (PARTITION BY roll_call_id, party))
              WHEN 1 THEN 'yes' WHEN -1 THEN 'no' END AS line,
       stance IN ('yes', 'no') AND stance <> line AS defects
FROM unified_ballot_table
