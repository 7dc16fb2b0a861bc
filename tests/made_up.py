"""Synthetic rows and pages for tests. People, places and addresses are fictional, and all corruption is deliberate."""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

HOUSE_LIST_URL = "https://house.example/members"
SENATE_LIST_URL = "https://senate.example/members.xml"
TOTALS_HEADER = ("Party", "Yeas", "Nays", "Present", "Not Voting")
# Shortly before a daylight saving time transition in the tests' time zone.
START_TIME = datetime(2021, 3, 14, 1, 30)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def house_url(number: int, year: int = 2021) -> str:
    return f"https://house.example/Votes/{year}{number:03d}?Page=2"


def senate_url(number: int) -> str:
    return f"https://senate.example/vote1171/vote_117_1_{number:05d}.htm"


def make_fetch(
    fetch_id: int,
    url: str,
    body: str | None,
    minutes: float = 0,
    status: int | None = 200,
) -> dict:
    timestamps = {"fetched_at": at(minutes), "stored_at": at(minutes)}
    return {
        "fetch_id": fetch_id,
        "url": url,
        "http_status": status,
        "body": body,
        **timestamps,
    }


def request(
    request_id: int,
    chamber: str | None,
    number: int | None,
    bucket: str | None = None,
    **overrides,
) -> dict:
    keys = {"vote_year": 2021, "congress": 117, "session_no": 1, "vote_number": number}
    return (
        {
            "request_id": request_id,
            "requested_at": START_TIME,
            "chamber": chamber,
            "bucket_name": bucket,
        }
        | keys
        | overrides
    )


def make_journal_entry(
    entry_id: int, roll_call_id: str, minutes: float = 0, **overrides
) -> dict:
    defaults = {
        "question": "On Passage",
        "bill_label": "H.B. 1",
        "required_majority": "1/2",
    }
    return (
        {"entry_id": entry_id, "roll_call_id": roll_call_id, "voted_at": at(minutes)}
        | defaults
        | overrides
    )


def make_html_table(header, rows, attributes: str = "") -> str:
    lines = ["".join(f"<th>{cell}</th>" for cell in header)]
    lines += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    return (
        f"<table{attributes}>"
        + "\n".join(f"<tr>{line}</tr>" for line in lines)
        + "</table>"
    )


def make_ballot_cells(
    name: str, member_id: str, party: str, vote: str, state: str = "Vermont"
) -> list[str]:
    return [f'<a href="/Members/{member_id}">{name}</a>', "", party, state, "", vote]


def make_house_page(totals, ballots, header=TOTALS_HEADER) -> str:
    return f"<html><body>{make_html_table(header, totals)}{make_html_table('abcdef', ballots)}</body></html>"


def make_member_cells(
    name: str, member_id: str, party: str = "Democrat", district: str = "1st"
) -> list[str]:
    return [
        f'<a href="/members/{member_id}"><span data-name="x">{name}</span></a>',
        party,
        "Vermont (VT)",
        district,
    ]


def make_house_roster_page(members) -> str:
    return make_html_table("x", []) + make_html_table(
        "abcd", members, ' class="wide library-table"'
    )


def make_senate_page(lines, title: str = "Vote") -> str:
    content = '<span class="contenttext">\n' + "<br>\n".join(lines) + "</span>"
    return (
        f'<title>{title}</title><div class="newspaperDisplay_3column">{content}</div>'
    )


def make_senator(
    member_id: str | None,
    last_name: str,
    party: str = "D",
    state: str = "VT",
    **overrides,
) -> dict:
    names = {
        "full_name": f"{last_name} ({party}-{state})",
        "last_name": last_name,
        "first_name": "Al",
    }
    return {
        "member_id": member_id,
        **names,
        "party": party,
        "state_code": state,
    } | overrides


def make_senate_roster_xml(senators) -> str:
    tags = ("bioguide_id", "member_full", "last_name", "first_name", "party", "state")
    members = [
        "".join(f"<{tag}>{text or ''}</{tag}>" for tag, text in zip(tags, row.values()))
        for row in senators
    ]
    return (
        "<roster>"
        + "".join(f"<member>{member}</member>" for member in members)
        + "</roster>"
    )


def make_house_fetch_rows(
    fetch_id: int,
    number: int,
    votes: dict[int, str],
    minutes: float = 0,
    year: int = 2021,
) -> list[dict]:
    """Build scraped ballot rows from votes keyed by member number. Even-numbered members are Democrats."""
    roll_call = {
        "roll_call_id": f"house-{year}-{number:03d}",
        "congress": (year - 1787) // 2,
        "vote_year": year,
    }
    fetch_fields = {
        "fetch_id": fetch_id,
        "vote_number": number,
        "fetched_at": at(minutes),
        "stored_at": at(minutes),
    }
    return [
        {
            **roll_call,
            **fetch_fields,
            "ballot_pos": position,
            "ballot_name": f"Member {member}",
            "member_link": f"/Members/M{member:06d}",
            "party": "Republican" if member % 2 else "Democratic",
            "state_name": ("Vermont", "Ohio", "Guam")[member % 3],
            "vote": vote,
        }
        for position, (member, vote) in enumerate(votes.items())
    ]


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables of a small archive with far more data quality issues than real data."""
    generator = _DirtyDataGenerator(seed)
    house_ballots = generator.house_ballots()
    return {
        "house_ballots": house_ballots,
        "house_totals": generator.house_totals(house_ballots),
        "house_roster": generator.house_roster(),
        "senate_ballots": generator.senate_ballots(),
        "senate_roster": generator.senate_roster(),
        "vote_requests": generator.vote_requests(),
        "vote_pages": generator.vote_pages(),
        "roster_pages": generator.roster_pages(),
        "saved_files": generator.saved_files(),
        "roll_call_journal": generator.roll_call_journal(),
        "state_codes": [
            {"state_name": "VERMONT", "state_code": "VT"},
            {"state_name": "OHIO", "state_code": "OH"},
        ],
    }


_VOTE_NUMBERS = (
    1,
    2,
    3,
    5,
    6,
    9,
    19,
    30,
    998,
    999,
    1000,
    1001,
    4094,
    4095,
    4096,
    4097,
    123456,
)
_EDGE_CASE_VOTES = (
    "Yes",
    "Aye",
    "No",
    "Present",
    "Not Voting",
    "Not Voting",
    "YEA",
    " Yea",
    "Doe",
    "",
    None,
)
_EDGE_CASE_NAMES = (
    "Doe",
    "Doe (VT)",
    'Doe, Al "Ace" (OH)',
    " Núñez  Jr.\r\n",
    "a\\b",
    "#1",
    "",
    None,
)
_REGULAR_SENATORS = [
    make_senator(f"S{i:06d}", f"Plain{i}", "DR"[i % 2], "TX") for i in range(100)
]
_EDGE_CASE_SENATORS = [
    make_senator("M000001", "Doe", "D", "VT"),
    make_senator("M000014", "Doe", "R", "OH"),
    make_senator("T000003", "Núñez", "R", "VT"),
    make_senator("T000004", "O’Bræn–Łoß", "I", "OH"),
    make_senator("T000005", "Roe", "D", "AK", full_name="Al  Roe"),
    make_senator("T000006", "Roe", "D", "AK"),
    make_senator("T000007", "Poe ", "L", "HI", full_name="Poe"),
    make_senator("T000008", "Poe", "R", "HI"),
    make_senator(None, "Vacant"),
]


class _DirtyDataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = iter(self.sample(range(2**40, 2**40 + 5000), 5000))

    def sometimes(self, default, *alternatives, chance: float = 0.08):
        return self.choice(alternatives) if self.random() < chance else default

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def times(self) -> dict:
        fetched_at = at(
            self.choice((0, 0, 29.99, 30, 60, 60.01, 90, 121, 60 * 24 * 300))
        )
        delay = self.choice(
            (
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(400),
            )
        )
        return {"fetched_at": fetched_at, "stored_at": fetched_at + delay}

    def house_ballots(self) -> list[dict]:
        rows = []
        for year, first_member in ((2015, 0), (2016, 0), (2017, 2), (2019, 1)):
            for vote_number in self.sample(_VOTE_NUMBERS, 14):
                party_votes = self.choices(("Yea", "Nay"), k=2)
                error_rate = self.choice((0, 0, 0.05, 0.3))
                for _ in range(self.choice((1, 1, 2, 5))):
                    members = range(
                        first_member, first_member + self.sometimes(14, 1, 5)
                    )
                    votes = {
                        m: self.sometimes(
                            party_votes[m % 2], "Yea", "Nay", chance=2 * error_rate
                        )
                        for m in members
                    }
                    # One member is often absent, and four often vote no together.
                    votes[5] = self.sometimes("Not Voting", "Yea", chance=0.2)
                    votes |= dict.fromkeys(
                        self.sample((2, 6, 8, 10), 3) if vote_number % 3 == 0 else (),
                        "Nay",
                    )
                    timestamps, ballots = self.times(), make_house_fetch_rows(
                        next(self.ids), vote_number, votes, year=year
                    )
                    rows += [
                        self.damaged(ballot, error_rate) | timestamps
                        for ballot in ballots
                    ]
        return self.repeated(rows)

    def damaged(self, ballot: dict, chance: float) -> dict:
        link = ballot["member_link"]
        dirty_values = {
            "member_link": (
                f"http://elsewhere.example/{link[-7:]}",
                link.lower(),
                "/Members/M000004",
                "#",
                None,
            ),
            "party": ("Democrat", "Independent", "republican", "Ünity", "🌹", "", None),
            "state_name": ("vermont", "Ohio", "", None),
            "ballot_name": _EDGE_CASE_NAMES,
            "vote": _EDGE_CASE_VOTES,
        }
        return ballot | {
            key: self.sometimes(ballot[key], *dirty_values[key], chance=chance)
            for key in dirty_values
        }

    def house_totals(self, ballots: list[dict]) -> list[dict]:
        rows = []
        for ballot in {ballot["fetch_id"]: ballot for ballot in ballots}.values():
            vote_columns = self.choice((("yeas", "nays"), ("ayes", "noes")))
            for position, party in enumerate(self.parties()):
                counts = {
                    column: self.sometimes(self.randrange(8), None)
                    for column in (*vote_columns, "present", "not_voting")
                }
                rows.append(ballot | counts | {"row_pos": position, "party": party})
        return self.repeated(rows)

    def parties(self) -> list[str | None]:
        defaults = ["Democratic", "Republican", "Independent", "Total"]
        return self.sometimes(
            defaults,
            self.choices([*defaults, "", None], k=self.randrange(7)),
            chance=0.5,
        )

    def house_roster(self) -> list[dict]:
        return [
            {
                "congress": congress,
                "member_pos": position,
                "representative": self.sometimes(
                    f"Member {member}, Al", *_EDGE_CASE_NAMES, chance=0.4
                ),
                "party": self.sometimes(
                    "Republican" if member % 2 else "Democrat", "Independent", "", None
                ),
                "state_label": self.choice(
                    ("Vermont (VT)", "Ohio", "Guam (GU) (x)", "", None)
                ),
                "district": self.choice(("1st", "At Large", "", None)),
                "profile_link": self.sometimes(
                    f"/members/M{member:06d}", f"/Members/M{member:06d}", None
                ),
            }
            for congress in (113, 114, 115)
            for position, member in enumerate(self.choices(range(16), k=18))
        ]

    def senate_lines(self) -> list[tuple[str | None, str | None]]:
        if self.random() < 0.25:
            return [
                (senator["full_name"], self.choice(("Yea", "Nay")))
                for senator in _REGULAR_SENATORS
            ]
        dirty_names = (
            "Doe",
            "DOE (R-OH)",
            "Nu\N{COMBINING TILDE}nez\xa0 (R-VT)",
            "O'Braen-Loss (I-OH)",
            "Al Roe (D-AK)",
        )
        dirty_names += (
            "(Acting) Poe (R-HI)",
            "Nuenz (R-VT)",
            "Жoe",
            "Vacant",
            "(D-VT)",
            "Nobody at all",
            "",
            None,
        )
        senators = self.sample(_EDGE_CASE_SENATORS, self.sometimes(8, 1))
        names = [
            self.sometimes(senator["full_name"], *dirty_names, chance=0.3)
            for senator in senators
        ]
        return [
            (
                name,
                self.sometimes(
                    self.choice(("Yea", "Nay")), *_EDGE_CASE_VOTES, chance=0.3
                ),
            )
            for name in names
        ]

    def senate_ballots(self) -> list[dict]:
        rows = []
        for congress, session in ((114, 1), (114, 2), (115, 1), (117, 1)):
            for vote_number in self.sample(_VOTE_NUMBERS, 14):
                keys = {
                    "congress": congress,
                    "session_no": session,
                    "vote_number": vote_number,
                }
                keys["roll_call_id"] = f"senate-{congress}-{session}-{vote_number:05d}"
                for _ in range(self.choice((1, 1, 3))):
                    fetch_fields = keys | self.times() | {"fetch_id": next(self.ids)}
                    for position, (name, vote) in enumerate(self.senate_lines()):
                        rows.append(
                            fetch_fields
                            | {
                                "ballot_pos": position,
                                "ballot_name": name,
                                "vote": vote,
                            }
                        )
        return self.repeated(rows)

    def senators(self) -> list[dict]:
        dirty_senators = [
            {key: self.sometimes(value, None) for key, value in senator.items()}
            for senator in _EDGE_CASE_SENATORS
        ]
        return (
            self.sample(dirty_senators, 8) + _EDGE_CASE_SENATORS[:2] + _REGULAR_SENATORS
        )

    def senate_roster(self) -> list[dict]:
        return [
            senator | {"congress": congress, "member_pos": position}
            for congress in (114, 115)
            for position, senator in enumerate(self.senators())
        ]

    def vote_requests(self) -> list[dict]:
        rows = []
        for request_id in range(150):
            bucket = self.choice(
                ("desk", "Desk", "../night shift", "..", "", None, None)
            )
            row = request(
                request_id,
                self.choice(("house", "senate")),
                self.choice(_VOTE_NUMBERS),
                bucket,
            )
            row["chamber"] = self.sometimes(row["chamber"], "House", "joint", None)
            row["requested_at"] = at(self.choice((-60.01, -60, -0.01, 0, 30, 61)))
            keys = ("vote_year", "congress", "session_no", "vote_number")
            rows.append(
                row | {key: self.sometimes(row[key], 0, -1, None) for key in keys}
            )
        return self.repeated(rows)

    def fetched(self, url: str, body: str) -> dict:
        status = self.sometimes(200, 500, None)
        body = self.sometimes(body, "", "<p>Back soon.</p>", None)
        return make_fetch(next(self.ids), url, body, status=status) | self.times()

    def house_body(self) -> str:
        reordered_header = ("Not Voting", "Noes", "Party", "Ayes", "Present")
        header = self.sometimes(TOTALS_HEADER, reordered_header, ("Party",), chance=0.2)
        cells = ("1", "2", " 3&nbsp;", "1,234", "<b>4</b>", "&ndash;", "")
        totals = [
            [party or "", *self.choices(cells, k=self.sometimes(4, 2))]
            for party in self.parties()
        ]
        ballots = []
        for member in self.choices(range(8), k=8):
            name = self.sometimes(
                f"Member {member}",
                "N&#250;&#xF1;ez (VT)",
                "A &amp; &lt;B&gt;",
                "",
                chance=0.3,
            )
            vote = self.choice(("Yea", "Nay", *_EDGE_CASE_VOTES)) or ""
            row = make_ballot_cells(
                name,
                f"M{member:06d}",
                self.choice(("Democratic", " Republican\r\n", "")),
                vote,
            )
            ballots.append(
                self.sometimes(
                    row, row[:5], row[:1], [*row, "x"], [name, *row[1:]], chance=0.3
                )
            )
        page = "<!-- <table></table> -->" + make_house_page(totals, ballots, header)
        return self.sometimes(
            page, page[: page.rindex("</td>")], page.replace("td>", "TD>"), chance=0.3
        )

    def senate_body(self) -> str:
        lines = [
            f"{name or ''}, <b>{vote}</b>" if vote else name or "&nbsp;"
            for name, vote in self.senate_lines()
        ]
        page = make_senate_page(
            [self.sometimes(line, line + ", paired") for line in lines]
        )
        invalid_pages = (
            page.replace("Vote", "Vote Unavailable", 1),
            page.replace("title", "h1"),
            page.replace("span", "p"),
        )
        return self.sometimes(page, *invalid_pages, make_senate_page([]), chance=0.3)

    def vote_pages(self) -> list[dict]:
        rows = [
            self.fetched("https://elsewhere.example/", self.house_body())
            for _ in range(2)
        ]
        for vote_number in self.sample(_VOTE_NUMBERS, 15):
            short_url = house_url(vote_number).removesuffix("?Page=2")
            body_factories = {
                house_url(vote_number): self.house_body,
                short_url: self.house_body,
            }
            for url, make_body in (
                body_factories | {senate_url(vote_number): self.senate_body}
            ).items():
                bodies = [make_body(), make_body()]
                rows += [
                    self.fetched(url, self.choice(bodies))
                    for _ in range(self.choice((1, 1, 2, 8)))
                ]
        return rows

    def roster_pages(self) -> list[dict]:
        rows = []
        for _ in range(12):
            members = []
            for member in [*self.sample(range(7), 6), 0]:
                name = self.sometimes(
                    f"Member {member}, Al, Jr.",
                    "Núñez",
                    "Doe,  Al\r\n &quot;Ace&quot; ",
                )
                party = self.sometimes("Democrat", "Republican", "")
                row = make_member_cells(
                    name, f"M{member:06d}", party, " 8 <sup>th</sup>"
                )
                row_without_name_attr = [
                    row[0].replace(
                        'data-name="x"', self.choice(('class="name"', 'class="x"'))
                    ),
                    *row[1:],
                ]
                malformed_rows = (
                    row[:3],
                    ["Vacant", *row[1:]],
                    row_without_name_attr,
                    [*row[:2], "Guam", "x"],
                )
                members.append(self.sometimes(row, *malformed_rows, chance=0.2))
            senate_xml = make_senate_roster_xml(self.senators())
            rows.append(self.fetched(HOUSE_LIST_URL, make_house_roster_page(members)))
            senate_xml = self.sometimes(
                senate_xml,
                senate_xml[:-30],
                senate_xml.replace("party>", "caucus>", 2),
                chance=0.4,
            )
            rows.append(self.fetched(SENATE_LIST_URL, senate_xml))
        return rows

    def saved_files(self) -> list[dict]:
        headers = (
            "Name,Representative,State,District,Party,Vote",
            "bioguide_id,last_name,first_name,party,state,district,vote",
            "full_name,vote,id,name,party,state,district,member_id",
            "id,last_name,first_name,party,state,vote,cleaned_name",
            "Name,Vote",
        )
        values = (
            *_EDGE_CASE_NAMES,
            *_EDGE_CASE_VOTES,
            "M000001",
            "http://elsewhere.example/M000002",
            "Yea",
            "Nay",
        )
        rows = []
        for vote_number in range(40):
            header = self.choice(headers).split(",")
            records = [
                self.choices(values, k=len(header)) for _ in range(self.randrange(5))
            ]
            buffer = io.StringIO()
            csv_rows = [
                self.sometimes(record, record[:2], [*record, "x"], [])
                for record in records
            ]
            csv.writer(buffer, lineterminator=self.choice(("\n", "\r\n"))).writerows(
                [header, *csv_rows]
            )
            csv_text = self.choice(("", "\N{BYTE ORDER MARK}")) + buffer.getvalue()
            json_text = json.dumps(
                [dict(zip(header, record)) for record in records],
                ensure_ascii=vote_number % 2 == 0,
            )
            for extension, content in self.choices(
                ((".csv", csv_text), (".json", json_text), (".csv.bak", csv_text)), k=4
            ):
                file_text = self.sometimes(
                    content, content[:-1], content + "]", "", None, chance=0.2
                )
                file_row = {
                    "file_id": next(self.ids),
                    "file_path": f"data/vote_{vote_number}{extension}",
                    "file_text": file_text,
                }
                rows.append(file_row | {"saved_at": at(self.randrange(2))})
        return rows

    def roll_call_journal(self) -> list[dict]:
        timestamps = [
            self.sometimes(at(minutes), None, chance=0.3)
            for minutes in range(-20, 180, 10)
        ]
        return [
            make_journal_entry(
                entry_id,
                f"senate-117-1-{self.choice(_VOTE_NUMBERS):05d}",
                voted_at=timestamp,
            )
            for entry_id, timestamp in enumerate(timestamps)
        ]
