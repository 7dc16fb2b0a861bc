"""Unicode-aware trimming and case and accent folding. All string transformations propagate nulls."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property: six control characters and all separators.
WHITESPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)

# ASCII equivalents for letters and punctuation that accent stripping does not handle.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "\N{HYPHEN}": "-",
    "\N{NON-BREAKING HYPHEN}": "-",
    "\N{FIGURE DASH}": "-",
    "\N{EN DASH}": "-",
    "\N{EM DASH}": "--",
}


def _build_folding_table() -> dict[str, str]:
    table = dict(ASCII_REPLACEMENTS)
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents and letter.islower():
            table[letter] = ASCII_REPLACEMENTS.get(base, base)
    return table


_FOLDING_TABLE = _build_folding_table()


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including non-breaking spaces and line breaks."""
    return btrim(text, lit(WHITESPACE))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace into a single space and trim the ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty."""
    return coalesce(text, lit("")) == ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def before_bracket(text: ColumnOrName) -> Column:
    """Return the text before the first ``" ("``: ``Doe (VT)`` becomes ``Doe``."""
    return substring_index(text, " (", 1)


def without_brackets(text: ColumnOrName) -> Column:
    """Remove every substring from ``(`` to the next ``)`` on the same line."""
    return regexp_replace(text, r"\([^)\n]*+\)", "")


def fold(text: ColumnOrName) -> Column:
    """Lowercase the text, strip accents from Latin letters, and convert quotes and dashes to ASCII."""
    single_char_map = {
        char: replacement
        for char, replacement in _FOLDING_TABLE.items()
        if len(replacement) == 1
    }
    folded = regexp_replace(lower(text), r"\p{Mn}(?<=\p{IsLatin}.)\p{Mn}*+", "")
    folded = translate(
        folded, "".join(single_char_map), "".join(single_char_map.values())
    )
    for char, replacement in _FOLDING_TABLE.items():
        if char not in single_char_map:
            folded = replace(folded, lit(char), lit(replacement))
    return folded


def from_code_point(code_point: ColumnOrName) -> Column:
    """Convert a Unicode code point to its character. Spark's ``char`` alone wraps around at 256."""
    code_point = as_column(code_point)
    return when(code_point < 128, F.char(code_point)).otherwise(
        decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
