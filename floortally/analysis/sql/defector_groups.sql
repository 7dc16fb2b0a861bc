-- uses: votes_with_party_line
WITH rebels AS (
    SELECT roll_call_id, congress, party, member_id, roll_calls
    FROM votes_with_party_line
    JOIN (SELECT congress, count(DISTINCT roll_call_id) AS roll_calls FROM house_ballots GROUP BY ALL) USING (congress)
    WHERE chamber = 'house' AND defects AND party IN ('D', 'R')
), pairs AS (
    SELECT a.*, b.member_id AS partner
    FROM rebels a JOIN rebels b ON a.roll_call_id = b.roll_call_id AND a.party = b.party AND a.member_id < b.member_id
), sets AS (
    SELECT congress, party, roll_calls, member_id || ',' || partner AS member_ids, 2 AS group_size FROM pairs
    UNION ALL
    SELECT c.congress, c.party, c.roll_calls, concat_ws(',', pairs.member_id, partner, c.member_id), 3
    FROM pairs JOIN rebels c ON pairs.roll_call_id = c.roll_call_id AND pairs.party = c.party AND partner < c.member_id
)
SELECT congress, party, member_ids, group_size, count(*) AS together
FROM sets GROUP BY ALL HAVING together >= 2 AND 20 * together >= min(roll_calls)
