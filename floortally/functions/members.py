"""Column expressions for member IDs, parties and name-based join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    regexp_extract,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from floortally.functions.text import (
    ColumnOrName,
    as_column,
    before_bracket,
    collapse_spaces,
    fold,
    without_brackets,
)

# URL prefixes before the member ID in vote page links and roster links.
BALLOT_LINK_PREFIX = "/Members/"
ROSTER_LINK_PREFIX = "/members/"

MAJOR_PARTIES = ("D", "R")
PARTY_NAMES = {"D": "Democratic", "I": "Independent", "R": "Republican"}

_PARTY_STATE_PATTERN = r"\(([A-Z])-([A-Z]{2})\)"
# Fast path: nearly all names are ASCII words with an optional parenthesized suffix and only need lowercasing.
_PLAIN_NAME_PATTERN = r"\A[\w'-]++(?: [\w'-]++)*+(?: \([\w-]++\))?\z"


def linked_id(link: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` from a link to get the member ID. External links are unchanged, so they match no member."""
    return replace(link, lit(prefix), lit(""))


def extract_link_suffix(link: ColumnOrName) -> Column:
    """Return a link's last seven bytes, which hold the member ID on any site. Slicing bytes avoids counting characters."""
    return substring(as_column(link).cast("binary"), -7, 7).cast("string")


def is_member_id(text: ColumnOrName) -> Column:
    """Check whether the text is an uppercase letter followed by six digits."""
    return as_column(text).rlike(r"\A[A-Z][0-9]{6}\z")


def trailing_id(link: ColumnOrName) -> Column:
    """Extract the member ID at the end of a link to any site, or null."""
    return when(is_member_id(extract_link_suffix(link)), extract_link_suffix(link))


def party_letter(party: ColumnOrName) -> Column:
    """Return the party's first letter, so ``Democrat`` and ``Democratic`` map to the same code."""
    return substring(party, 1, 1)


def split_last_first_name(name: ColumnOrName) -> tuple[Column, Column]:
    """Split ``Doe, Al, Jr.`` into ``Doe`` and ``Al, Jr.``; without a comma the first name is null."""
    parts = split(name, ", ", 2)
    return get(parts, 0), get(parts, 1)


def surname(name: ColumnOrName) -> Column:
    """Extract the surname from a House name: the text before the first comma or parenthesis."""
    return substring_index(substring_index(name, ",", 1), " (", 1)


def extract_bracketed_party(ballot_name: ColumnOrName) -> Column:
    """Extract ``I`` from ``Doe (I-VT)``, or an empty string if there is no party-state suffix."""
    return regexp_extract(ballot_name, _PARTY_STATE_PATTERN, 1)


def bracketed_state(ballot_name: ColumnOrName) -> Column:
    """Extract ``VT`` from ``Doe (I-VT)``, or an empty string if there is no party-state suffix."""
    return regexp_extract(ballot_name, _PARTY_STATE_PATTERN, 2)


def surname_key(last_name: ColumnOrName) -> Column:
    """Build the join key for a roster surname: fold case and accents, leaving whitespace unchanged."""
    return fold(last_name)


def full_name_key(full_name: ColumnOrName) -> Column:
    """Build the join key for a roster full name: fold case and accents and collapse whitespace, keeping parentheses."""
    is_plain = as_column(full_name).rlike(_PLAIN_NAME_PATTERN)
    return when(is_plain, lower(full_name)).otherwise(fold(collapse_spaces(full_name)))


def ballot_name_key(ballot_name: ColumnOrName) -> Column:
    """Build the join key for a Senate ballot name: like :func:`full_name_key`, but without parenthesized text."""
    normalized = fold(collapse_spaces(without_brackets(ballot_name)))
    return when(
        as_column(ballot_name).rlike(_PLAIN_NAME_PATTERN),
        lower(before_bracket(ballot_name)),
    ).otherwise(normalized)
