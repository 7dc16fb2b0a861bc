WITH names AS (
    SELECT 'ballot_name' AS kind, ballot_name AS raw_name FROM senate_ballots
    UNION SELECT 'full_name', full_name FROM senate_roster
    UNION SELECT 'last_name', last_name FROM senate_roster
), spaced AS (
    SELECT *, lower(if(kind = 'last_name', raw_name, trim(regexp_replace(
        if(kind = 'ballot_name', regexp_replace(raw_name, '\(.*?\)', '', 'g'), raw_name), '[\s\pZ]+', ' ',
        'g')))) AS name
    FROM names WHERE raw_name IS NOT NULL
)
SELECT kind, raw_name, coalesce(array_to_string(list_transform(
    list_transform(regexp_extract_all(name, '(?s)\p{Latin}\p{Mn}*|.'),
                   lambda letter: if(regexp_matches(letter, '\p{Latin}'), strip_accents(letter), letter)),
    lambda letter: coalesce(MAP {'ß': 'ss', 'æ': 'ae', 'œ': 'oe', '—': '--'}[letter],
                            translate(letter, 'øłđ‘’“”‐‑‒–', 'old''''""----'))), ''), '') AS name_key
FROM spaced
