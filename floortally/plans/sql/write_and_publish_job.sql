-- uses: publish_vote_files, vote_manifest, house_vote_job, senate_vote_job, house_summary_job, senate_summary_job
WITH parties AS (
    SELECT roll_call_id, 'summary' AS output_kind, list(members ORDER BY party) AS party_sums,
           list(coalesce(MAP {'D': 'Democratic', 'I': 'Independent', 'R': 'Republican'}[party], party) ORDER BY party)
               AS party_columns
    FROM (
        SELECT roll_call_id, party, count(*) AS members FROM (
            SELECT * FROM senate_vote_job QUALIFY
            row_number() OVER (PARTITION BY roll_call_id, member_id ORDER BY match_tier, ballot_pos, member_pos) = 1
        ) WHERE party IS NOT NULL AND vote IS NOT NULL GROUP BY ALL
    ) GROUP BY roll_call_id
), outputs AS (
    SELECT *, count(*) AS records FROM (
        SELECT roll_call_id, 'detail' AS output_kind FROM house_vote_job
        UNION ALL SELECT roll_call_id, 'detail' FROM senate_vote_job
        UNION ALL SELECT roll_call_id, 'summary' FROM house_summary_job
        UNION ALL SELECT roll_call_id, 'summary' FROM senate_summary_job
    ) GROUP BY ALL
)
SELECT bucket_name, object_key, roll_call_id, records, coalesce(party_columns, []) AS party_columns,
       coalesce(party_sums, []) AS party_sums
FROM (
    SELECT * REPLACE ('releases/votes/' || object_key AS object_key) FROM publish_vote_files
    UNION ALL
    SELECT '', chamber || '/' || if(output_kind = 'detail', detail_stem, summary_stem) || unnest(['.csv', '.json']),
           roll_call_id, output_kind, records
    FROM outputs JOIN vote_manifest USING (roll_call_id)
)
LEFT JOIN parties USING (roll_call_id, output_kind)
