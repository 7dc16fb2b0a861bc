-- uses: house_totals_extract
WITH parties AS (
    SELECT regexp_replace(url, '.*/(\d{4})(\d+).*', 'house-\1-\2') AS roll_call_id, fetch_id, fetched_at, party,
           avg(yes_count) FILTER (party <> '') AS yes_mean, avg(no_count) FILTER (party <> '') AS no_mean
    FROM house_totals_extract JOIN vote_pages USING (fetch_id)
    WHERE row_pos NOT IN (2, 3) AND regexp_full_match(url, 'https://house\.example/Votes/\d{7,}(\?Page=2)?')
    GROUP BY ALL
)
SELECT roll_call_id, fetch_id, coalesce(sum(yes_mean), 0) AS yes_total, coalesce(sum(no_mean), 0) AS no_total,
       if(yes_total > no_total, 'Yes', 'No') AS leader
FROM parties GROUP BY roll_call_id, fetch_id, fetched_at
QUALIFY row_number() OVER (PARTITION BY roll_call_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
