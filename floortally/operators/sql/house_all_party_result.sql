-- uses: current_house_totals
SELECT roll_call_id, sum(yes_count)::BIGINT AS yes_total, sum(no_count)::BIGINT AS no_total,
       yes_total - no_total AS margin, if(margin > 0, 'Yes', 'No') AS leader,
       if(sum(yes_count - no_count) FILTER (party IN ('Democratic', 'Republican')) > 0, 'Yes',
           'No') AS two_party_leader,
       leader <> two_party_leader AS leader_differs
FROM (
    SELECT *, coalesce(yeas, ayes, 0) AS yes_count, coalesce(nays, noes, 0) AS no_count
    FROM current_house_totals WHERE party <> 'Total'
    QUALIFY row_number() OVER (PARTITION BY roll_call_id, party ORDER BY row_pos) = 1
)
GROUP BY roll_call_id
