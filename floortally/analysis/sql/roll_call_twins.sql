-- uses: roll_call_sides
SELECT a.roll_call_id, b.roll_call_id AS twin_id, a.congress = b.congress AS same_congress,
       a.vote_year = b.vote_year AND abs(a.vote_number - b.vote_number) <= 10 AS are_neighbours,
       (list_unique(a.yes_members || a.no_members || b.yes_members || b.no_members)
        - len(list_intersect(a.yes_members, b.yes_members))
            - len(list_intersect(a.no_members, b.no_members)))::INT AS distance
FROM roll_call_sides a JOIN roll_call_sides b
  ON abs(len(a.yes_members) - len(b.yes_members)) <= 4 AND abs(len(a.no_members) - len(b.no_members)) <= 4
WHERE a.roll_call_id <> b.roll_call_id AND distance <= 4
