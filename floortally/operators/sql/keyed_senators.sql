-- uses: senate_name_keys
SELECT seat.*, name_key AS cleaned_name, if(kind = 'full_name', 1, 2) AS tier
FROM senate_roster seat JOIN senate_name_keys
  ON (kind = 'full_name' AND raw_name = full_name) OR (kind = 'last_name' AND raw_name = last_name)
WHERE member_id IS NOT NULL
