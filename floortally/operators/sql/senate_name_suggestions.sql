-- uses: senate_unmatched_report, keyed_senators
WITH names AS (
    SELECT congress, cleaned_name, count(*) AS ballots FROM senate_unmatched_report
    WHERE cleaned_name <> '' GROUP BY ALL
), compared AS (
    -- DuckDB counts edits in bytes, so wide characters are swapped for capitals, which no key has.
    SELECT congress, names.cleaned_name, member_id, last_name, member_pos,
           regexp_replace(names.cleaned_name || seat.cleaned_name, '[[:ascii:]]', '', 'g') AS wide,
           levenshtein(translate(names.cleaned_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(seat.cleaned_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
    FROM names JOIN keyed_senators seat USING (congress) WHERE tier = 2
)
SELECT congress, cleaned_name, ballots, member_id, last_name, distance
FROM names LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (congress, cleaned_name)
QUALIFY row_number() OVER (PARTITION BY congress, cleaned_name ORDER BY distance, member_pos) = 1
