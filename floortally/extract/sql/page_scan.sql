-- uses: page_lookup
SELECT roll_call_id, url, fetch_id, body FROM page_lookup JOIN vote_pages USING (fetch_id, url)
