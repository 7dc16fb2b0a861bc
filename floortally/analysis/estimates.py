"""Approximate aggregates from mergeable sketches, and stratified sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from floortally.functions.members import party_letter
from floortally.functions.votes import matches_stance
from floortally.operators.fetches import (
    count_ballots,
    get_latest_fetch_rows,
    in_newest_fetch,
)
from floortally.operators.lookups import broadcast_if_small
from floortally.workspace import staged

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_margin_quantiles(
    scraped: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of the roll-call margin, ``abs(yes - no) / (yes + no)``, per congress."""
    yes, no = col("yes"), col("no")
    quantiles = percentile_approx(
        "margin", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        count_ballots(
            scraped,
            ["fetch_id"],
            yes=matches_stance("vote", "yes"),
            no=matches_stance("vote", "no"),
        )
        .transform(in_newest_fetch, scraped)
        .select("congress", try_divide(F.abs(yes - no), yes + no).alias("margin"))
        .dropna()
        .groupBy("congress")
        .agg(
            count("*").alias("roll_calls"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("margins"),
        )
        .select(
            "congress", "roll_calls", explode("margins").alias("percentile", "margin")
        )
        .select("congress", "percentile", "roll_calls", "margin")
    )


def estimate_distinct_counts(scraped: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct roll calls and ballots per month, per year and overall (``all``).

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    key_hashes = {
        "roll_calls": xxhash64("roll_call_id"),
        "ballots": when(
            col("ballot_name").isNotNull(), xxhash64("roll_call_id", "ballot_name")
        ),
    }
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        scraped.select(
            trunc(col("fetched_at").cast("date"), "month").alias("month"),
            *(expr.alias(name) for name, expr in key_hashes.items()),
        )
        .groupBy("month")
        .agg(
            count("*").alias("raw_rows"),
            *(hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in key_hashes),
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def audit_sample(scraped: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample ``size`` ballots per congress and party from the latest fetches, each with its sampling ``weight``.

    The ballots with the lowest hash-based sample keys are selected, so the result is independent of row
    order. A pre-filter limits the shuffle to about ``2 * size + 100`` candidates per stratum; the
    probability that it leaves too few is below 1e-40.
    """
    strata_cols = ["congress", "party"]
    ballot_key = ("roll_call_id", "ballot_pos")
    sample_key = xxhash64(*ballot_key, lit(seed)) / 2.0**64 + 0.5
    scraped = scraped.withColumn("party", coalesce(party_letter("party"), lit("")))
    sizes = staged(
        in_newest_fetch(
            count_ballots(scraped, ["fetch_id", "party"], ballots=lit(True)), scraped
        )
        .groupBy(*strata_cols)
        .agg(F.sum("ballots").alias("stratum_size"))
    )
    candidates = scraped.join(broadcast_if_small(sizes), strata_cols).filter(
        sample_key * col("stratum_size") <= 2 * size + 100
    )
    return (
        get_latest_fetch_rows(
            scraped,
            "ballot_pos",
            "party",
            "ballot_name",
            "vote",
            "stratum_size",
            among=candidates,
        )
        .withColumn(
            "draw",
            row_number().over(
                Window.partitionBy(*strata_cols).orderBy(sample_key, *ballot_key)
            ),
        )
        .filter(col("draw") <= size)
        .withColumn("weight", col("stratum_size") / least("stratum_size", lit(size)))
        .select(
            *ballot_key, *strata_cols, "ballot_name", "vote", "stratum_size", "weight"
        )
    )
