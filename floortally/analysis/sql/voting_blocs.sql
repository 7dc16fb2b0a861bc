-- uses: house_member_votes, member_agreement
WITH RECURSIVE links AS MATERIALIZED (
    SELECT congress, unnest([member_a, member_b]) AS member_id, unnest([member_b, member_a]) AS partner
    FROM member_agreement
    JOIN (SELECT congress, count(DISTINCT roll_call_id) AS roll_calls FROM house_ballots GROUP BY ALL) USING (congress)
    WHERE 2 * shared_votes >= roll_calls AND 100 * agreed_votes >= 95 * shared_votes
), reached AS (
    -- Only a member without a lesser partner can be the least of a bloc.
    SELECT DISTINCT congress, member_id AS origin, member_id
    FROM house_member_votes ANTI JOIN (SELECT * FROM links WHERE partner < member_id) USING (congress, member_id)
    UNION
    SELECT congress, origin, partner FROM reached JOIN links USING (congress, member_id)
)
SELECT congress, member_id, min(origin) AS bloc_id, count(*) OVER (PARTITION BY congress, min(origin)) AS bloc_size
FROM reached GROUP BY congress, member_id
