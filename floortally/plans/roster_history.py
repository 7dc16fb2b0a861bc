"""SCD Type 2 history of each member's name, party and district, built from member list snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct, when, year

from floortally.extract import rosters
from floortally.functions.times import fetch_order, time_bucket
from floortally.operators.fetches import by_fetch, first_rows
from floortally.operators.screening import accepted
from floortally.operators.sequences import Ordering, with_previous_row
from floortally.sinks.tables import Table
from floortally.sources.sites import DEFAULT_SITES, SiteConfig

_SEAT_COLUMNS = ("chamber", "member_id", *rosters.SEAT_COLUMNS)


class RosterHistory:
    """Maintains the ingested ``snapshots`` and the ``terms`` derived from them, both in ``folder``.

    A term is a run of consecutive snapshots of a chamber that list a member with the same attributes.
    ``opens`` is the first snapshot in the run and ``closes`` is the first snapshot after it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sites: SiteConfig = DEFAULT_SITES
    ):
        self.sites = sites
        self.snapshots = Table(
            spark,
            f"{folder}/snapshots",
            ["fetch_day", "fetch_id"],
            block=year("fetch_day"),
        )
        self.terms = Table(spark, f"{folder}/terms")

    def merge(self, fetches: DataFrame) -> None:
        """Merge a batch of fetched member lists. Failed and unparseable fetches are ignored and never close a term.

        History is recomputed only from the date of the batch's earliest snapshot, so an on-time batch
        reads little existing data and a late-arriving snapshot is still applied in the correct order.
        """
        new_snapshots = self.snapshots.write(self._members(fetches))
        first_day = new_snapshots.agg(F.min("fetch_day")).first()[0]
        if first_day is None and self.terms.exists():
            return
        members = self.snapshots.read().filter(col("fetch_day") >= lit(first_day))
        self.terms.replace_all(
            _merge_adjacent_spans(
                self._spans(members, cut=lit(first_day).cast("timestamp_ntz"))
            )
        )

    def read(self) -> DataFrame:
        """Return one row per term, with ``valid_from`` and ``valid_to`` (null for current terms)."""
        return self.terms.read().select(
            "chamber",
            "member_id",
            col("opens.fetch_id").alias("first_fetch_id"),
            *rosters.SEAT_COLUMNS,
            col("opens.fetched_at").alias("valid_from"),
            col("closes.fetched_at").alias("valid_to"),
        )

    def _members(self, fetches: DataFrame) -> DataFrame:
        fetch_cols = ("fetched_at", "fetch_id")
        # Member lists compress so well that a whole batch may fit in one input split, which a single task would parse.
        roster_rows = rosters.both_chambers(
            rosters.house_members_compact(
                by_fetch(fetches.filter(self.sites.is_house_member_list())), fetch_cols
            ),
            rosters.senators(
                by_fetch(fetches.filter(self.sites.is_senate_member_list())), fetch_cols
            ),
        )
        members = first_rows(
            accepted(roster_rows),
            ["member_id", "chamber", *fetch_cols],
            "member_pos",
            *rosters.SEAT_COLUMNS,
        )
        return members.withColumn("fetch_day", col("fetched_at").cast("date"))

    def _spans(self, members: DataFrame, cut: Column) -> DataFrame:
        """Return a span to the next snapshot per member row from ``cut`` onward, plus stored terms up to the cutoff."""
        snapshots = members.select("chamber", "fetched_at", "fetch_id").distinct()
        ordering = Ordering.of_fetches("chamber", block=time_bucket("fetched_at", 60))
        next_snapshots = with_previous_row(snapshots, ordering).select(
            "chamber", "previous.fetch_id", fetch_order().alias("next")
        )
        spans = (
            members.filter(col("member_id").isNotNull())
            .join(next_snapshots, ["chamber", "fetch_id"], "left")
            .select(
                *_SEAT_COLUMNS,
                fetch_order().alias("opens"),
                col("next").alias("closes"),
            )
        )
        if not self.terms.exists():
            return spans
        # End terms still open at the cutoff at the first snapshot on or after it, whose previous fetch id is null.
        span_end = when(col("closes.fetched_at") < cut, col("closes")).otherwise(
            col("next")
        )
        return spans.union(
            self.terms.read()
            .filter(col("opens.fetched_at") < cut)
            .join(next_snapshots.filter(col("fetch_id").isNull()), "chamber", "left")
            .select(*_SEAT_COLUMNS, "opens", span_end)
        )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans with the same attributes. At a shared boundary, the end (-1) and start (+1) cancel out."""
    boundaries = [
        struct(col(name).alias("at"), lit(delta).alias("step"))
        for name, delta in (("opens", 1), ("closes", -1))
    ]
    member_window = Window.partitionBy("chamber", "member_id").orderBy("at", "step")
    return (
        spans.select(*_SEAT_COLUMNS, inline(array(*boundaries)))
        .filter(col("at").isNotNull())
        .groupBy(*_SEAT_COLUMNS, "at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .withColumn("closes", lead("at").over(member_window))
        .filter(col("step") > 0)
        .select(*_SEAT_COLUMNS, col("at").alias("opens"), "closes")
    )
