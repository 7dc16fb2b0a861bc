SELECT DISTINCT * FROM house_ballots
QUALIFY rank() OVER (PARTITION BY roll_call_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
