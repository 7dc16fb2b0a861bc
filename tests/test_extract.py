"""Check which records the extractors reject and why, using synthetic malformed pages."""

from floortally.extract import house_pages, manifest, rosters, senate_pages
from floortally.operators.screening import accepted
from floortally.sources.sites import SiteConfig
from tests import made_up
from tests.support import QUERIES, make_df, to_sorted_tuples, write_archive


def pages(spark, *bodies):
    return make_df(
        spark,
        "vote_pages",
        [
            made_up.make_fetch(number, "x", body, number)
            for number, body in enumerate(bodies)
        ],
    )


def test_invalid_requests_include_rejection_reason(spark):
    requests = [
        made_up.request(1, "House", 1),
        made_up.request(2, "house", 0),
        made_up.request(3, "house", 1, vote_year=None),
        made_up.request(4, "senate", 1, congress=-1),
        made_up.request(5, "senate", 1, session_no=None),
        made_up.request(6, "senate", 1, vote_year=-1),
    ]
    assert to_sorted_tuples(
        manifest.invalid_requests(make_df(spark, "vote_requests", requests * 2)),
        "request_id",
        "reason",
    ) == [
        (1, "unknown_chamber"),
        (2, "bad_vote_number"),
        (3, "bad_vote_year"),
        (4, "bad_congress"),
        (5, "bad_session_no"),
    ]


def test_manifest_urls_use_site_config(spark):
    sites = SiteConfig(
        house="https://a.example/", senate="https://b.example/", senate_votes="floor/"
    )
    requests_df = make_df(
        spark,
        "vote_requests",
        [made_up.request(1, "house", 1234), made_up.request(2, "senate", 7)],
    )
    assert to_sorted_tuples(
        manifest.build_manifest(requests_df, sites), "url", "summary_stem"
    ) == [
        (
            "https://a.example/Votes/20211234?Page=2",
            "house_partisan_summary_2021_vote_1234",
        ),
        (
            "https://b.example/floor/vote1171/vote_117_1_00007.htm",
            "senate_partisan_summary_117_1_vote_00007",
        ),
    ]


def test_short_ballot_rows_are_skipped_or_quarantined_without_shifting_positions(spark):
    row = made_up.make_ballot_cells("Doe", "M000001", "Democratic", "Yea")
    parsed_df = house_pages.parse(
        pages(
            spark,
            made_up.make_house_page([], [row[:4], row[:5], row]),
            "<table></table>",
            None,
        )
    )
    assert to_sorted_tuples(
        house_pages.ballots(parsed_df), "fetch_id", "ballot_pos", "reason"
    ) == [
        (0, 1, "five_cells"),
        (0, 2, None),
        (1, -1, "no_ballot_table"),
        (2, -1, "no_ballot_table"),
    ]
    assert to_sorted_tuples(house_pages.totals(parsed_df), "fetch_id", "reason") == [
        (1, "unknown_totals"),
        (2, "unknown_totals"),
    ]


def test_only_non_negative_integers_parse_as_counts(spark):
    counts = {
        "1,234": 1234,
        "007": 7,
        "12,34": None,
        "1.0": None,
        "-1": None,
        "٣": None,
        "9" * 30: None,
        "": None,
    }
    parsed_df = house_pages.parse(
        pages(spark, made_up.make_house_page([["Party", text] for text in counts], []))
    )
    assert to_sorted_tuples(
        house_pages.totals(parsed_df), "row_pos", "yes_count"
    ) == list(enumerate(counts.values()))


def test_senate_lines_split_on_first_two_commas(spark):
    lines = [
        "Doe (I-VT), <span>Yea</span>",
        " &nbsp;\r",
        "Roe",
        "Poe, Jr., Nay",
        "Moe,Yea",
        "Noe, ",
    ]
    ballots_df = senate_pages.ballots(
        senate_pages.parse(pages(spark, made_up.make_senate_page(lines)))
    )
    assert to_sorted_tuples(ballots_df, "ballot_pos", "ballot_name", "vote") == [
        (0, "Doe (I-VT)", "Yea"),
        (1, "Roe", None),
        (2, "Poe", "Jr."),
        (3, "Moe,Yea", None),
        (4, "Noe", ""),
    ]


def test_senators_are_extracted_only_from_well_formed_rosters(spark):
    xml = made_up.make_senate_roster_xml(
        [made_up.make_senator("M000001", " D&#246;<![CDATA[<e>]]>", first_name="")]
    )
    duplicate_tag_xml = xml.replace("</party>", "</party><party>R</party>")
    pages_df = pages(
        spark,
        duplicate_tag_xml,
        xml + "<x/>",
        xml[:-1],
        xml.replace("state>", "State>"),
        "<a>&nbsp;</a>",
    )
    members_df = rosters.senators(pages_df)
    assert to_sorted_tuples(
        accepted(members_df), "last_name", "first_name", "party"
    ) == [(" Dö<e>", None, "D")]
    reasons = [
        reason for _, reason in to_sorted_tuples(members_df, "fetch_id", "reason")
    ]
    assert reasons == [None, "ill_formed", "ill_formed", "missing_tag", "ill_formed"]


def test_latest_roster_skips_many_unparseable_fetches(spark):
    valid_rosters = [
        made_up.make_senate_roster_xml([made_up.make_senator("M000001", name)])
        for name in ("Old", "New")
    ]
    roster_df = rosters.extract_latest_roster(
        pages(spark, *valid_rosters, *["<p>Back soon."] * 30), rosters.senators
    )
    assert to_sorted_tuples(roster_df, "fetch_id", "last_name") == [(1, "New")]


def test_parsers_handle_deep_nesting_and_markup_in_attributes(spark):
    noise = '<div title="<!--" alt="see <table> below">' + "<div>" * 11 + "</div>" * 12
    senate = made_up.make_senate_page(
        [f"Doe, {'<span>' * 11}Yea{'</span>' * 11}", "Mu&ntildeoz, Nay"]
    )
    senate = senate_pages.parse(
        pages(spark, senate.replace("<span class", f"{noise}<span class"))
    )
    assert to_sorted_tuples(senate_pages.ballots(senate), "ballot_name", "vote") == [
        ("Doe", "Yea"),
        ("Muñoz", "Nay"),
    ]

    house = made_up.make_house_page(
        [[f"{noise}Republican", 1]],
        [made_up.make_ballot_cells("Doe", "M000001", noise, "Yea")],
    )
    house = house_pages.parse(pages(spark, noise + house))
    assert to_sorted_tuples(house_pages.ballots(house), "member_id", "vote") == [
        ("M000001", "Yea")
    ]
    assert to_sorted_tuples(house_pages.totals(house), "party", "yes_count") == [
        ("Republican", 1)
    ]

    roster_html = made_up.make_house_roster_page(
        [made_up.make_member_cells(f"{noise}Doe, Al", "M000001")]
    )
    assert to_sorted_tuples(
        rosters.house_members_compact(pages(spark, noise + roster_html)), "full_name"
    ) == [("Doe, Al",)]


def test_refetch_queue_flags_only_truncated_pages_as_cut_short(spark, tmp_path):
    row = made_up.make_ballot_cells("Doe", "M000001", "Democratic", "Yea")
    house = made_up.make_house_page([["Total", 2, 0, 0, 0]], [row, row[:5]])
    senate = made_up.make_senate_page(["Doe, Yea"] * 2)
    unclosed_table_html = house.replace("</table></body>", "</body>")
    bodies = {
        "house": (
            house,
            house[: house.rindex("<tr>")],
            house.replace(">2<", ">3<"),
            unclosed_table_html,
        ),
        "senate": (
            senate,
            senate[: senate.rindex("Yea")],
            senate.removesuffix("</div>"),
            None,
        ),
    }
    url_builders = {"house": made_up.house_url, "senate": made_up.senate_url}
    cases = list(
        enumerate((chamber, number) for chamber in bodies for number in range(1, 6))
    )
    folder = write_archive(
        tmp_path,
        vote_requests=[made_up.request(case, *roll_call) for case, roll_call in cases],
        vote_pages=[
            made_up.make_fetch(case, url_builders[chamber](n), bodies[chamber][n - 1])
            for case, (chamber, n) in cases
            if n < 5
        ],
    )
    assert to_sorted_tuples(
        QUERIES["refetch_queue"](spark, folder), "roll_call_id", "reason"
    ) == [
        ("house-2021-002", "cut_short"),
        ("house-2021-003", "fewer_than_announced"),
        ("house-2021-005", "missing"),
        ("senate-117-1-00002", "cut_short"),
        ("senate-117-1-00004", "failed"),
        ("senate-117-1-00005", "missing"),
    ]


def test_simple_queries_return_expected_rows(spark, tmp_path):
    row = made_up.make_ballot_cells("Doe", "M000001", "Democratic", "Yea")
    old_html = made_up.make_house_page([], [row])
    new_html = made_up.make_house_page([], [row[:5], [*row[:5], "Nay"]])
    house_url = made_up.house_url(1)
    senate_url = made_up.senate_url(1)
    senators = [
        made_up.make_senator(f"S00000{number}", f"Name{number}", party)
        for number, party in enumerate("DDL")
    ]
    fetch_metadata = {
        "fetch_id": 1,
        "roll_call_id": "senate-117-1-00001",
        "congress": 117,
        "fetched_at": made_up.START_TIME,
    }
    ballots = [
        ("Name0", "Yea"),
        ("Name1", "Yea"),
        ("Name2", "Nay"),
        ("Name2", "Yea"),
        ("Nobody", "Yea"),
    ]
    folder = write_archive(
        tmp_path,
        vote_requests=[made_up.request(1, "house", 1), made_up.request(2, "house", -1)],
        vote_pages=[
            *(
                made_up.make_fetch(1, house_url, new_html, 5),
                made_up.make_fetch(2, house_url, old_html),
                made_up.make_fetch(3, house_url, "", 9, 500),
            ),
            made_up.make_fetch(
                4,
                senate_url,
                made_up.make_senate_page(["Doe, <b>Yea</b>"], " A &amp; B "),
            ),
        ],
        senate_roster=[
            senator | {"congress": 117, "member_pos": position}
            for position, senator in enumerate(senators)
        ],
        senate_ballots=[
            fetch_metadata | {"ballot_pos": position, "ballot_name": name, "vote": vote}
            for position, (name, vote) in enumerate(ballots)
        ],
    )

    def run_query(name, *columns):
        return to_sorted_tuples(QUERIES[name](spark, folder), *columns)

    assert run_query("page_scan") == [("house-2021-001", house_url, 1, new_html)]
    assert run_query("request_quarantine", "request_id", "reason") == [
        (2, "bad_vote_number")
    ]
    assert run_query("house_ballots_compact") == [
        (1, 1, "Doe", "Nay"),
        (2, 0, "Doe", "Yea"),
    ]
    assert run_query("senate_block_extract") == [(4, "A & B", "\nDoe, Yea")]
    assert run_query("party_vote_counts", "party", "vote", "members") == [
        ("D", "Yea", 2),
        ("L", "Nay", 1),
    ]
