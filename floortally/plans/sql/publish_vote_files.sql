-- uses: valid_requests, vote_manifest, house_vote_job, senate_vote_job, house_summary_job, senate_summary_job
SELECT bucket_name, chamber || '/' || if(output_kind = 'detail', detail_stem, summary_stem) || ending AS object_key,
       roll_call_id, output_kind, records
FROM (
    SELECT *, count(*) AS records FROM (
        SELECT roll_call_id, 'detail' AS output_kind FROM house_vote_job
        UNION ALL SELECT roll_call_id, 'detail' FROM senate_vote_job
        UNION ALL SELECT roll_call_id, 'summary' FROM house_summary_job
        UNION ALL SELECT roll_call_id, 'summary' FROM senate_summary_job
    ) GROUP BY ALL
)
JOIN vote_manifest USING (roll_call_id)
JOIN (
    SELECT DISTINCT roll_call_id, bucket_name, unnest(['.csv', '.json']) AS ending
    FROM valid_requests WHERE bucket_name <> ''
) USING (roll_call_id)
