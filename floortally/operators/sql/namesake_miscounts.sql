-- uses: counted_senators, senators_own_ballots
SELECT roll_call_id, member_id, counted.ballot_pos AS counted_pos, counted.vote AS counted_vote,
       own.ballot_pos AS own_pos, own.vote AS own_vote
FROM counted_senators counted JOIN senators_own_ballots own USING (roll_call_id, member_id)
WHERE counted.vote IS DISTINCT FROM own.vote
