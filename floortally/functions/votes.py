"""Map raw vote values to stances and determine the leading side."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, count_if, get, lit, when

from floortally.functions.text import ColumnOrName, as_column

# Exact vote values for each stance. Anything else, such as a candidate's name, maps to "other".
STANCE_WORDS = {
    "yes": ("Yea", "Aye", "Yes"),
    "no": ("Nay", "No"),
    "present": ("Present",),
    "absent": ("Not Voting",),
}
STANCES = (*STANCE_WORDS, "other")
SIDES = ("yes", "no")

CHAMBER_SEATS = {"house": 435, "senate": 100}
WINNER_MARK = " ✓"


def matches_stance(vote: ColumnOrName, stance: str) -> Column:
    """Check whether the vote is one of the values for ``stance``."""
    return as_column(vote).isin(*STANCE_WORDS[stance])


def recode_vote(vote: ColumnOrName) -> Column:
    """Map ``Yea`` and ``Aye`` to ``Yes`` and ``Nay`` to ``No``, leaving other values unchanged."""
    return (
        when(matches_stance(vote, "yes"), "Yes")
        .when(matches_stance(vote, "no"), "No")
        .otherwise(as_column(vote))
    )


def stance_index(vote: ColumnOrName) -> Column:
    """Return the index of the vote's stance in :data:`STANCES`."""
    cases = [
        when(matches_stance(vote, stance), index)
        for index, stance in enumerate(STANCE_WORDS)
    ]
    return coalesce(*cases, lit(STANCES.index("other")))


def stance_name(index: ColumnOrName) -> Column:
    """Return the stance at ``index`` in :data:`STANCES`."""
    return get(lit(list(STANCES)), as_column(index))


def count_stance(stance: str, party: str | None = None) -> Column:
    """Build an aggregate that counts rows with ``stance``, optionally filtered by ``party``."""
    has_stance = col("stance") == stance
    return count_if(
        has_stance if party is None else has_stance & (col("party") == party)
    )


def leading_side(
    yes_count: ColumnOrName, no_count: ColumnOrName, labels: tuple[str, str] = SIDES
) -> Column:
    """Return the label of the side with more votes; ties resolve to the no side.

    Leading does not imply passing: ballots don't record tie-breaking votes or supermajority requirements.
    """
    return when(as_column(yes_count) > as_column(no_count), labels[0]).otherwise(
        labels[1]
    )


def party_line(yes_count: ColumnOrName, no_count: ColumnOrName) -> Column:
    """Return the side that more of a party's members voted for, or null on a tie."""
    yes_count = as_column(yes_count)
    no_count = as_column(no_count)
    return when(yes_count > no_count, "yes").when(yes_count < no_count, "no")


def mark_winner(label: ColumnOrName, is_winner: ColumnOrName) -> Column:
    """Append a check mark to the label if it belongs to the leading side."""
    return concat(label, when(as_column(is_winner), WINNER_MARK).otherwise(""))
