-- uses: senators_own_ballots
WITH sides AS (
    SELECT *, count(*) OVER (PARTITION BY congress, member_id) AS own_votes
    FROM senators_own_ballots WHERE party IN ('D', 'R') AND vote IN ('Yea', 'Nay')
), pairs AS (
    SELECT a.congress, a.member_id, a.party, b.member_id AS ally_id, count(*) AS shared_votes,
           count(*) FILTER (a.vote = b.vote) / count(*) AS agreement
    FROM sides a JOIN sides b ON a.roll_call_id = b.roll_call_id AND a.party <> b.party
    GROUP BY 1, 2, 3, 4 HAVING 2 * count(*) >= min(a.own_votes)
)
SELECT congress, member_id, (row_number() OVER (
           PARTITION BY congress, member_id ORDER BY agreement DESC, shared_votes DESC, ally_id))::INT AS place,
       party, ally_id, shared_votes, agreement
FROM pairs QUALIFY place <= 3
