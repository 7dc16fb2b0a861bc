WITH RECURSIVE ballots AS (
    SELECT DISTINCT fetch_id, ballot_pos, [ballot_name, state_name] AS known_as,
           nullif(regexp_extract(member_link, '[A-Z]\d{6}$'), '') AS member_id
    FROM house_ballots WHERE ballot_name <> '' AND state_name <> ''
), seen AS (
    SELECT DISTINCT known_as, member_id FROM ballots
), reached AS (
    SELECT DISTINCT known_as AS origin, known_as FROM seen
    UNION
    SELECT origin, other.known_as FROM reached JOIN seen USING (known_as) JOIN seen other USING (member_id)
), clusters AS (
    SELECT origin, min(member_id) AS cluster_id, count(DISTINCT known_as) AS cluster_aliases,
           count(DISTINCT member_id) AS cluster_ids
    FROM reached JOIN seen USING (known_as) GROUP BY ALL
)
SELECT known_as[1] AS ballot_name, known_as[2] AS state_name, count(*) AS ballots,
       count(*) FILTER (member_id IS NULL) AS unlinked_ballots, cluster_id, cluster_aliases, cluster_ids
FROM ballots JOIN clusters ON origin = known_as GROUP BY ALL
