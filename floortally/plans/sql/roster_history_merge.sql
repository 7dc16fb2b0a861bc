-- uses: listed_members
WITH snapshots AS (
    SELECT chamber, fetch_id, row_number() OVER in_order AS place, lead(fetched_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT chamber, fetch_id, fetched_at FROM listed_members)
    WINDOW in_order AS (PARTITION BY chamber ORDER BY fetched_at, fetch_id)
), listings AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY chamber, member_id, full_name, party, state, district ORDER BY place) AS run
    FROM (
        SELECT * FROM listed_members WHERE member_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fetch_id, member_id ORDER BY member_pos) = 1
    ) JOIN snapshots USING (chamber, fetch_id)
)
SELECT chamber, member_id, first(fetch_id ORDER BY place) AS first_fetch_id, full_name, party, state, district,
       min(fetched_at) AS valid_from, last(next_at ORDER BY place) AS valid_to
FROM listings GROUP BY chamber, member_id, full_name, party, state, district, run
