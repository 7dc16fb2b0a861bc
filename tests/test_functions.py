"""Check edge cases of the column expressions."""

import csv
import io
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import lit, transform

from floortally.functions import csv_text, members, text, votes
from tests.support import evaluate_expression

CASES = {
    "strip": (text.strip, {"\xa0\t a  b\r\n\N{IDEOGRAPHIC SPACE}": "a  b", " \n": ""}),
    "collapse_spaces": (text.collapse_spaces, {"\xa0a \r\n\xa0b ": "a b"}),
    "before_bracket": (
        text.before_bracket,
        {"Doe (VT) (x)": "Doe", "Doe(VT)": "Doe(VT)", "": ""},
    ),
    "without_brackets": (
        text.without_brackets,
        {"(a) b (c (d) e)": " b  e)", "a (b\nc)": "a (b\nc)", "(a\rb)": ""},
    ),
    "fold": (
        text.fold,
        {
            "NÚÑEZ": "nunez",
            "Nu\N{COMBINING ACUTE ACCENT}n\N{COMBINING TILDE}\N{COMBINING DOT BELOW}ez": "nunez",
            "ẞßÆŒØŁĐǼǾİỆ": "ssssaeoeoldaeoie",
            "O’B “x” a–b—c": 'o\'b "x" a-b--c',
            "Й и\N{COMBINING BREVE} Ά 李 þ": "й и\N{COMBINING BREVE} ά 李 þ",
        },
    ),
    "ballot_name_key": (
        members.ballot_name_key,
        {"(Acting) Van  Núñez \xa0(D-VT)": "van nunez", "(D-VT)": ""},
    ),
    "full_name_key": (members.full_name_key, {" Doe  (D-VT)": "doe (d-vt)"}),
    "surname_key": (members.surname_key, {" Van  Doe": " van  doe"}),
    "surname": (
        members.surname,
        {"Doe, Al (VT)": "Doe", "Doe (VT), Al": "Doe", "Van Doe": "Van Doe"},
    ),
    "linked_id": (
        partial(members.linked_id, prefix=members.BALLOT_LINK_PREFIX),
        {"/Members/M000001": "M000001", "/members/M000001": "/members/M000001"},
    ),
    "trailing_id": (
        members.trailing_id,
        {
            "x?id=M000001": "M000001",
            "éM000001": "M000001",
            "m000001": None,
            "M000001\n": None,
            "M00001": None,
        },
    ),
    "first_name": (
        lambda name: members.split_last_first_name(name)[1],
        {"Doe, Al, Jr.": "Al, Jr.", "Doe,Al": None},
    ),
    "bracketed_state": (
        members.bracketed_state,
        {"(x) Doe (I-VT) (D-OH)": "VT", "Doe (ID-VT)": ""},
    ),
    "party_letter": (members.party_letter, {"Democrat": "D", "🌹 Party": "🌹", "": ""}),
    "recode_vote": (
        votes.recode_vote,
        {"Yea": "Yes", "Aye": "Yes", "Nay": "No", "YEA": "YEA", "Yeas": "Yeas"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_handles_edge_cases(spark, name):
    function, cases = CASES[name]
    assert evaluate_expression(spark, function, [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a", "é", " ", ",", '"', '""', "\n", "\r\n"], k=12))
        for _ in range(2000)
    ]
    texts.append("cut,between the two ends of a line\r")
    expected = [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]

    def parse_csv(column):
        return transform(
            csv_text.records(column),
            lambda line: transform(csv_text.fields(line), csv_text.unquote),
        )

    assert evaluate_expression(spark, parse_csv, texts) == expected


def test_csv_is_quoted_only_where_needed(spark):
    cases = {
        " a ": " a ,x",
        "a,b": '"a,b",x',
        '6"': '"6""",x',
        "a\rb": '"a\rb",x',
        "": ",x",
        None: ",x",
    }
    assert evaluate_expression(
        spark, lambda value: csv_text.format_csv_record(value, lit("x")), cases
    ) == list(cases.values())
