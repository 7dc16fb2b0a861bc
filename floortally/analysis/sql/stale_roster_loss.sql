-- uses: current_house_ballots
SELECT congress, roster_congress, sum(copies)::BIGINT AS ballots,
       sum(if(is_plain, copies, 0))::BIGINT AS plain_matches,
       sum(if(NOT is_plain AND has_ending, copies, 0))::BIGINT AS recovered,
       ballots - plain_matches - recovered AS unmatched, unmatched / ballots AS unmatched_share
FROM (
    SELECT link.congress, seat.congress AS roster_congress, member_link, copies,
           coalesce(bool_or(replace(member_link, '/Members/', '') = replace(profile_link, '/members/', '')),
               false) AS is_plain,
           bool_or(nullif(regexp_extract(member_link, '[A-Z]\d{6}$'), '') = right(profile_link, 7)) AS has_ending
    FROM (SELECT congress, member_link, count(*) AS copies FROM current_house_ballots GROUP BY ALL) link,
        house_roster seat
    GROUP BY ALL
)
GROUP BY congress, roster_congress
