"""Parse and format CSV text stored in a column.

Spark's ``from_csv`` parses a single record with a known field count. A saved file holds many records, with
line breaks inside quotes, and a record with the wrong field count must be distinguished from one with empty fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from floortally.functions.text import ColumnOrName, as_column

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = (
    rf"(?:\A{_BYTE_ORDER_MARK})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"
)


def records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records terminated by LF or CRLF, ignoring a byte order mark."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "")


def fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes inside them."""
    quoted_text, trailing_text = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    value = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return when(field.startswith('"'), value).otherwise(field)


def format_csv_record(*values: ColumnOrName) -> Column:
    """Format values as a CSV record, quoting only where needed. Nulls are written as empty strings."""
    return concat_ws(
        ",",
        *(
            _quote_field(coalesce(as_column(value).cast("string"), lit("")))
            for value in values
        ),
    )


def _quote_field(text: Column) -> Column:
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)
