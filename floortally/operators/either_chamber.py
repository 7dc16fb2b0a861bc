"""Match ballots from both chambers to members using a common name key."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, when

from floortally.functions.members import full_name_key, surname
from floortally.functions.votes import CHAMBER_SEATS
from floortally.operators.lookups import broadcast_if_small


def common_name_key(name: Column) -> Column:
    """Normalize a name into a join key. House keys use only the surname, since House ballots give little more."""
    return full_name_key(when(col("chamber") == "house", surname(name)).otherwise(name))


def match_by_name_key(
    ballots: DataFrame,
    members: DataFrame,
    name_key: Callable[[Column], Column] = common_name_key,
) -> DataFrame:
    """Join ballots to members on chamber and name key, returning one row per match and keeping unmatched ballots."""
    ballots = ballots.withColumn("cleaned_name", name_key(col("ballot_name")))
    members = members.withColumn("cleaned_name", name_key(col("full_name")))
    return ballots.join(
        broadcast_if_small(members), ["chamber", "cleaned_name"], "left"
    )


def with_size_check(
    matches: DataFrame, seats: Mapping[str, int] = CHAMBER_SEATS
) -> DataFrame:
    """Add ``size_ok``: whether the roll call has one distinct member id per seat. All unmatched ballots count as one."""
    roll_call_window = Window.partitionBy("roll_call_id")
    expected_size = coalesce(
        *(when(col("chamber") == chamber, size) for chamber, size in seats.items())
    )
    return (
        matches.withColumn(
            "member_no", dense_rank().over(roll_call_window.orderBy("member_id"))
        )
        .withColumn(
            "size_ok", F.max("member_no").over(roll_call_window) == expected_size
        )
        .drop("member_no")
    )
