-- uses: house_member_votes
SELECT congress, member_id, field, ballot_value, roster_value, count(*) AS ballots,
       min(vote_year) AS first_year, max(vote_year) AS last_year
FROM (
    SELECT congress, member_id, vote_year, unnest(['party', 'state']) AS field,
           unnest([vote.party, state_name]) AS ballot_value,
           unnest([left(seat.party, 1), string_split(state_label, ' (')[1]]) AS roster_value
    FROM house_member_votes vote JOIN (
        SELECT congress, regexp_extract(profile_link, '[A-Z]\d{6}$') AS member_id,
               first(party ORDER BY member_pos) AS party, first(state_label ORDER BY member_pos) AS state_label
        FROM house_roster GROUP BY 1, 2
    ) seat USING (congress, member_id)
)
WHERE ballot_value <> '' AND roster_value <> '' AND ballot_value <> roster_value
GROUP BY ALL
