"""Array helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, lit, nullif

from floortally.functions.text import ColumnOrName


def drop_header(rows: ColumnOrName) -> Column:
    """Drop the first array element, regardless of its content."""
    return F.filter(rows, lambda _, index: index > 0)


def find_header_index(header: ColumnOrName, *names: str) -> Column:
    """Return the zero-based header index of the first of ``names`` that is present, or null."""
    positions = [nullif(array_position(header, name), lit(0)) for name in names]
    return (coalesce(*positions) - 1).cast("int")
