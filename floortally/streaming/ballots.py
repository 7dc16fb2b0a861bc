"""Streaming tables over scraped ballots. A fetch's rows may be duplicated and span several micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from floortally.functions.members import trailing_id
from floortally.functions.text import is_blank
from floortally.functions.times import MINUTES_PER_DAY, time_bucket
from floortally.functions.votes import stance_name, stance_index
from floortally.operators import senate
from floortally.operators.fetches import by_fetch, first_rows
from floortally.plans.ballot_store import BallotStore, BallotChangeSet
from floortally.sinks.blocks import BLOCK_DAYS, roll_call_block, slot_block
from floortally.sinks.tables import Table
from floortally.streaming.feeds import StreamingTable

_FETCH_COLUMNS = ("roll_call_id", "congress", "fetch_id", "fetched_at", "ballot_pos")
_MEMBER_KEYS = ("congress", "member_id")
_COUNTED_STANCES = ("yes", "no", "absent")
_TOTAL_COLUMNS = ("ballots", *(f"{stance}_count" for stance in _COUNTED_STANCES))


def senate_summaries(
    ballots: DataFrame, roster_df: DataFrame, output_dir: str
) -> StreamingTable:
    """Maintain member counts by party and vote for the latest fetch of each Senate roll call."""
    spark = ballots.sparkSession
    store = BallotStore(spark, f"{output_dir}/ballots")
    schema = "roll_call_id string, party string, vote string, fetch_id bigint, members bigint"
    summary_table = Table(
        spark,
        f"{output_dir}/summaries",
        ["roll_call_id"],
        schema=schema,
        block=roll_call_block(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df = store.merge(batch_df, batch_id).after
        matches_df = senate.match_by_name(
            by_fetch(current_df), roster_df, within=["congress"]
        )
        summary_table.write(
            senate.party_vote_counts(matches_df, keep=["fetch_id"]),
            clear=current_df,
            batch_id=batch_id,
        )

    return StreamingTable(
        ballots.select(*_FETCH_COLUMNS, "ballot_name", "vote"),
        output_dir,
        process_batch,
        summary_table.read,
    )


def member_totals(ballots: DataFrame, output_dir: str) -> StreamingTable:
    """Count votes per House member and congress. Each batch retracts its roll calls' old votes and adds the new."""
    spark = ballots.sparkSession
    store = BallotStore(spark, f"{output_dir}/ballots")
    schema = "congress int, member_id string, " + ", ".join(
        f"{column} bigint" for column in _TOTAL_COLUMNS
    )
    totals_table = Table(spark, f"{output_dir}/totals", _MEMBER_KEYS, schema=schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = totals_table.read().union(
            _compute_deltas(store.merge(batch_df, batch_id))
        )
        totals_df = combined_df.groupBy(*_MEMBER_KEYS).agg(
            *(F.sum(column).alias(column) for column in _TOTAL_COLUMNS)
        )
        totals_table.replace_all(
            totals_df.filter(col("ballots") > 0), batch_id=batch_id
        )

    vote_columns = (
        trailing_id("member_link").alias("member_id"),
        stance_index("vote").alias("stance"),
    )
    return StreamingTable(
        ballots.select(*_FETCH_COLUMNS, *vote_columns),
        output_dir,
        process_batch,
        totals_table.read,
    )


def senate_ballot_ingest(
    ballots: DataFrame, output_dir: str, block_days: int = BLOCK_DAYS
) -> StreamingTable:
    """Deduplicate Senate ballots into the ``ballots`` table, or ``quarantine`` if the name or vote is blank.

    Duplicates can arrive arbitrarily late, so they are removed by an anti-join against the stored rows to avoid
    unbounded streaming state. Only the ``block_days`` partition containing a ballot's fetch time is scanned.
    """
    spark = ballots.sparkSession
    status = (
        when(is_blank("ballot_name"), "no_name")
        .when(is_blank("vote"), "no_vote")
        .otherwise("accepted")
    )
    validated_df = ballots.select(
        *("fetch_id", "ballot_pos", "roll_call_id", "ballot_name", "vote"),
        status.alias("status"),
        time_bucket("fetched_at", MINUTES_PER_DAY).alias("day"),
    )
    schema = validated_df.schema.toDDL()
    block = slot_block("day", MINUTES_PER_DAY, block_days)
    accepted_table = Table(spark, f"{output_dir}/ballots", schema=schema, block=block)
    quarantine_table = Table(
        spark, f"{output_dir}/quarantine", schema=schema, block=block
    )
    is_accepted = col("status") == "accepted"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, df in (
            (accepted_table, batch_df.filter(is_accepted)),
            (quarantine_table, batch_df.filter(~is_accepted)),
        ):
            existing_df = table.matching(df, ["fetch_id"])
            table.write(
                df.distinct().join(
                    existing_df, ["fetch_id", "ballot_pos"], "left_anti"
                ),
                batch_id=batch_id,
            )

    return StreamingTable(
        validated_df,
        output_dir,
        process_batch,
        lambda: accepted_table.read().union(quarantine_table.read()).drop("day"),
    )


def _compute_deltas(changes: BallotChangeSet) -> DataFrame:
    """Compute deltas to each member's totals: -1 for each previous vote and +1 for each current vote."""
    sign = col("sign")
    stance = stance_name("stance")
    return (
        changes.before.withColumn("sign", lit(-1))
        .union(changes.after.withColumn("sign", lit(1)))
        .dropna(subset=["member_id"])
        .transform(by_fetch)
        .transform(
            first_rows, ["sign", "fetch_id", *_MEMBER_KEYS], "ballot_pos", "stance"
        )
        .select(
            *_MEMBER_KEYS,
            sign,
            *(when(stance == name, sign).otherwise(0) for name in _COUNTED_STANCES),
        )
    )
