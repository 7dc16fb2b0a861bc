-- uses: house_member_rows
SELECT fetch_id, member_pos,
       CASE WHEN contains(representative, ', ') THEN representative[instr(representative, ', ') + 2:] END AS first_name,
       string_split(representative, ', ')[1] AS last_name, representative, texts[2] AS party,
       split_part(texts[3], ' (', 1) AS state_name, coalesce(state_code, '') AS abbreviation,
       texts[4] AS district, member_id
FROM (
    SELECT *, coalesce(names[1], names[2]) AS representative, list_transform(
        cells, lambda cell: regexp_replace('<>' || cell || '<>', '[\s\pZ]*<[^>]*>[\s\pZ]*', '', 'g')) AS texts
    FROM house_member_rows
) LEFT JOIN state_codes ON state_codes.state_name = upper(split_part(texts[3], ' (', 1))
WHERE len(string_split(texts[3], ' (')) = 2
