"""Schemas for all archive tables. Timestamps are in UTC and positions are zero-based."""

_FETCHED_PAGE_SCHEMA = """
    fetch_id bigint, url string, fetched_at timestamp_ntz, stored_at timestamp_ntz, http_status int, body string
"""

SCHEMAS = {
    "vote_requests": """
        request_id bigint, requested_at timestamp_ntz, chamber string, vote_year int, congress int,
        session_no int, vote_number bigint, bucket_name string
    """,
    "vote_pages": _FETCHED_PAGE_SCHEMA,
    "roster_pages": _FETCHED_PAGE_SCHEMA,
    "house_ballots": """
        fetch_id bigint, roll_call_id string, congress int, vote_year int, vote_number bigint,
        fetched_at timestamp_ntz, stored_at timestamp_ntz, ballot_pos bigint, ballot_name string,
        member_link string, party string, state_name string, vote string
    """,
    "house_totals": """
        fetch_id bigint, roll_call_id string, fetched_at timestamp_ntz, row_pos bigint, party string,
        yeas bigint, nays bigint, ayes bigint, noes bigint, present bigint, not_voting bigint
    """,
    "senate_ballots": """
        fetch_id bigint, roll_call_id string, congress int, session_no int, vote_number bigint,
        fetched_at timestamp_ntz, stored_at timestamp_ntz, ballot_pos bigint, ballot_name string, vote string
    """,
    "house_roster": """
        congress int, member_pos bigint, representative string, party string, state_label string,
        district string, profile_link string
    """,
    "senate_roster": """
        congress int, member_pos bigint, member_id string, full_name string, last_name string,
        first_name string, party string, state_code string
    """,
    "state_codes": "state_name string, state_code string",
    "saved_files": "file_id bigint, file_path string, saved_at timestamp_ntz, file_text string",
    "early_rosters": """
        line_id bigint, chamber string, congress int, list_year int, member_id string, member_name string,
        party string, state_name string, state_code string, district string
    """,
    "roll_call_journal": """
        entry_id bigint, roll_call_id string, voted_at timestamp_ntz, question string, bill_label string,
        required_majority string
    """,
}
