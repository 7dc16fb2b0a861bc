"""Build the base table for the analyses: one cleaned vote per member and roll call.

A member's vote is their first ballot in the roll call's latest fetch. Ballots that can't be matched
to a member are excluded; :meth:`Ballots.unidentified` lists them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    col,
    concat,
    conv,
    floor,
    lit,
    nvl,
    shiftleft,
    shiftright,
    substring,
    unhex,
    when,
)

from floortally.functions.members import is_member_id, extract_link_suffix, trailing_id
from floortally.functions.text import blank_to_null, from_code_point
from floortally.functions.votes import CHAMBER_SEATS, stance_name, stance_index
from floortally.operators import senate
from floortally.operators.fetches import (
    by_fetch,
    get_latest_fetch_rows,
    first_rows,
    in_newest_fetch,
)
from floortally.operators.states import with_state_code
from floortally.sources.archive import Archive

UNIFIED_COLUMNS = (
    "roll_call_id",
    "member_id",
    "chamber",
    "congress",
    "party",
    "state_code",
    "stance",
)

# Bit offset and width of each field of a House ballot packed into a long.
_BALLOT_BIT_FIELDS = {
    "ballot_pos": (0, 12),
    "member_id": (12, 27),
    "stance": (39, 3),
    "party": (42, 21),
}
_IDS_PER_LETTER = 1_000_000


def house_votes(
    scraped_df: DataFrame,
    carry: Sequence[str] = (),
    fetches_df: DataFrame | None = None,
) -> DataFrame:
    """Return each House member's ``party`` letter and ``stance``, with the ``carry`` and roll call columns."""
    # Encode values as numbers for the shuffle so that Spark uses hash aggregation. Strings would force a sort.
    ballots_df = scraped_df.withColumns(
        {
            "member_id": extract_link_suffix("member_link"),
            "party": F.ascii(blank_to_null("party")),
            "stance": stance_index("vote"),
        }
    ).filter(is_member_id("member_id"))
    partitioned_df = _pack_and_shuffle_by_fetch(ballots_df, carry)
    votes_df = _deduplicate_ballots(
        partitioned_df,
        scraped_df if fetches_df is None else fetches_df,
        "house",
        ["party", *carry],
    )
    return votes_df.withColumn("party", from_code_point("party"))


def senate_votes(scraped_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return each senator's ``party``, ``state_code``, ``vote`` and ``stance``, with the roll call columns."""
    return _build_senate_votes(
        senate.match_by_state(scraped_df, roster_df, within=["congress"]), scraped_df
    )


def build_unified_votes(archive: Archive) -> DataFrame:
    """Return the scraped votes of both chambers in a unified schema."""
    return Ballots.scraped(archive).votes(archive.table("state_codes"))


class Ballots(NamedTuple):
    """The ``house`` ballots and state-matched ``senate`` ballots from all fetches.

    The latest fetch is determined from ``house_fetches`` and ``senate_fetches``, which are cheaper to read.
    """

    house: DataFrame
    senate: DataFrame
    house_fetches: DataFrame
    senate_fetches: DataFrame

    @classmethod
    def scraped(cls, archive: Archive, predicate: Column | None = None) -> "Ballots":
        """Load the scraped ballots, optionally filtered by a ``predicate`` on chamber and congress."""
        house_df, senate_df = (
            archive.table(f"{chamber}_ballots").withColumn("chamber", lit(chamber))
            for chamber in CHAMBER_SEATS
        )
        if predicate is not None:
            house_df = house_df.filter(predicate)
            senate_df = senate_df.filter(predicate)
        matches_df = senate.match_by_state(
            senate_df, archive.table("senate_roster"), within=["congress"]
        )
        return cls(house_df, matches_df, house_df, senate_df)

    def terms(self) -> DataFrame:
        """Return the ``chamber`` and ``congress`` of every fetch."""
        return self.house_fetches.select("chamber", "congress").union(
            self.senate_fetches.select("chamber", "congress")
        )

    def votes(self, state_codes: DataFrame) -> DataFrame:
        """Return the votes of both chambers in a unified schema."""
        # Also encode the two-letter state code as a number for the shuffle.
        encoded_state = conv(F.hex("state_code"), 16, 10).cast("long")
        ballots_df = with_state_code(
            self.house, state_codes.withColumn("state_code", encoded_state)
        )
        house_df = house_votes(ballots_df, ["state_code"], self.house_fetches)
        house_df = house_df.withColumn(
            "state_code", unhex(F.hex("state_code")).cast("string")
        )
        senate_df = _build_senate_votes(self.senate, self.senate_fetches)
        return house_df.select(*UNIFIED_COLUMNS).union(
            senate_df.select(*UNIFIED_COLUMNS)
        )

    def unidentified(self) -> DataFrame:
        """Return the latest unmatched ballots, with the reason: ``no_member_id``, ``no_match`` or ``ambiguous``."""

        def get_latest_unmatched(
            chamber: str, fetches_df: DataFrame, unmatched_df: DataFrame, reason: Column
        ) -> DataFrame:
            ballot_cols = ("ballot_pos", "ballot_name", "vote", "reason")
            latest_df = get_latest_fetch_rows(
                fetches_df,
                *ballot_cols,
                among=unmatched_df.withColumn("reason", reason),
            )
            return latest_df.select(
                "roll_call_id", *ballot_cols, lit(chamber).alias("chamber"), "congress"
            )

        missing_id_df = self.house.filter(trailing_id("member_link").isNull())
        unmatched_reason = when(col("candidate_count") == 0, "no_match").otherwise(
            "ambiguous"
        )
        return get_latest_unmatched(
            "house", self.house_fetches, missing_id_df, lit("no_member_id")
        ).union(
            get_latest_unmatched(
                "senate",
                self.senate_fetches,
                senate.unmatched(self.senate),
                unmatched_reason,
            )
        )


def _build_senate_votes(matches_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    ballots_df = matches_df.filter(col("member_id").isNotNull()).withColumn(
        "stance", stance_index("vote")
    )
    columns = ["party", "state_code", "vote"]
    partitioned_df = by_fetch(
        ballots_df.select("fetch_id", "member_id", "ballot_pos", "stance", *columns)
    )
    return _deduplicate_ballots(partitioned_df, fetches_df, "senate", columns)


def _pack_and_shuffle_by_fetch(
    ballots_df: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Repartition House ballots by fetch, bit-packing each so it shuffles as one long instead of one per column.

    The high bits of the position go in a separate column. They are nearly always zero and compress well.
    """
    id_digits = substring("member_id", 2, 6).try_cast("int")
    encoded_df = ballots_df.withColumns(
        {
            "member_id": F.ascii("member_id") * _IDS_PER_LETTER + id_digits,
            "party": nvl(col("party") + 1, lit(0)),
        }
    )
    packed, unpacked = lit(0), {}
    for name, (offset, width) in _BALLOT_BIT_FIELDS.items():
        packed = packed.bitwiseOR(
            shiftleft(col(name).cast("long").bitwiseAND(2**width - 1), offset)
        )
        unpacked[name] = (
            shiftright("packed", offset).bitwiseAND(2**width - 1).cast("int")
        )
    _, pos_width = _BALLOT_BIT_FIELDS["ballot_pos"]
    high_pos = shiftright("ballot_pos", pos_width).alias("high_pos")
    id_letter = char(floor(unpacked["member_id"] / _IDS_PER_LETTER))
    return by_fetch(
        encoded_df.select("fetch_id", high_pos, packed.alias("packed"), *carry)
    ).select(
        "fetch_id",
        concat(id_letter, substring(unpacked["member_id"].cast("string"), -6, 6)).alias(
            "member_id"
        ),
        shiftleft("high_pos", pos_width)
        .bitwiseOR(unpacked["ballot_pos"])
        .alias("ballot_pos"),
        unpacked["stance"].alias("stance"),
        when(unpacked["party"] > 0, unpacked["party"] - 1).alias("party"),
        *carry,
    )


def _deduplicate_ballots(
    ballots_df: DataFrame, scraped_df: DataFrame, chamber: str, columns: Sequence[str]
) -> DataFrame:
    return (
        first_rows(
            ballots_df, ["fetch_id", "member_id"], "ballot_pos", "stance", *columns
        )
        .transform(in_newest_fetch, scraped_df)
        .withColumns({"chamber": lit(chamber), "stance": stance_name("stance")})
        .drop("fetch_id")
    )
