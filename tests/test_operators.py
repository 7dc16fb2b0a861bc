"""Test the generic operators against brute-force results, forcing the data into many small partitions and blocks."""

from itertools import accumulate, combinations, groupby
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from floortally.analysis import similarity
from floortally.operators import sequences
from floortally.operators.components import connected_components
from floortally.operators.groups import with_group_totals
from floortally.workspace import checkpoint
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture
def scattered(spark):
    """Return a session with AQE coalescing disabled, so small shuffles span many partitions as large ones do."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["given", "sampled"])
def series(scattered, request):
    """Build data for three keys with long and short runs of values, and an ordering with explicit or sampled blocks."""
    rng = Random(0)
    values = {
        key: [
            value
            for value in rng.choices((1, 2, None), k=num_runs)
            for _ in range(rng.choice((1, 2, 12)))
        ]
        for key, num_runs in (("a", 40), ("b", 10), ("c", 1))
    }
    rows = [
        (key, 2 * i, value) for key in values for i, value in enumerate(values[key])
    ]
    ordering = sequences.Ordering(
        ["key"],
        ["place"],
        floor(col("place") / 5) if request.param == "given" else None,
    )
    return (
        scattered.createDataFrame(rows, "key string, place long, amount long"),
        ordering,
        values,
    )


def test_runs_continue_across_blocks(series):
    df, ordering, values = series
    expected = []
    for key in values:
        start, previous = 0, None
        for run_number, (value, run) in enumerate(groupby(values[key]), 1):
            end = start + len(list(run))
            first = {"place": 2 * start}
            last = {"place": 2 * end - 2}
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    end == len(values[key]),
                    first,
                    last,
                    end - start,
                    previous,
                )
            )
            start = end
            previous = {"value": value, "last": last}
    assert_same_rows(sequences.find_runs(df, ordering, col("amount")), expected)


def test_running_sum_forward_fill_and_lag_continue_across_blocks(series):
    df, ordering, values = series
    df = sequences.with_running_sums(df, ordering, total=coalesce("amount", lit(0)))
    df = sequences.forward_fill(
        df.withColumn("seen", when(df.amount == 2, df.place)), ordering, "seen"
    )
    expected = [
        (
            key,
            2 * i,
            total,
            max((2 * j for j in range(i + 1) if values[key][j] == 2), default=None),
            {"place": 2 * i - 2} if i else None,
        )
        for key in values
        for i, total in enumerate(accumulate(value or 0 for value in values[key]))
    ]
    assert_same_rows(sequences.with_previous_row(df, ordering).drop("amount"), expected)


def test_skewed_key_is_distributed_across_partitions(scattered):
    def get_max_partition_fraction(df):
        sizes = [
            size
            for (size,) in to_sorted_tuples(
                df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
        return max(sizes) / sum(sizes)

    scattered.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = scattered.range(20_000).select(
        lit("hot").alias("url"), lit(0).alias("fetched_at"), "id"
    )
    skewed_df = checkpoint(skewed_df.withColumnRenamed("id", "fetch_id"))
    totals_df = with_group_totals(skewed_df, ["url"], "fetch_id", fetches=count("*"))
    assert to_sorted_tuples(totals_df.select("fetches").distinct()) == [(20_000,)]
    assert get_max_partition_fraction(totals_df) < 0.1
    assert (
        get_max_partition_fraction(
            checkpoint(
                sequences.with_previous_row(
                    skewed_df, sequences.Ordering.of_fetches("url")
                )
            )
        )
        < 0.2
    )


def test_connected_components_of_shuffled_chain_star_and_clique(scattered):
    nodes = Random(0).sample(range(10_000), 721)
    chain = nodes[:500]
    star = nodes[500:700]
    clique = nodes[700:720]
    self_loop = nodes[720:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *combinations(clique, 2),
        (*self_loop, *self_loop),
    ]
    actual = connected_components(
        scattered.createDataFrame(edges, "a long, b long"), links_in_memory=1
    ).toPandas()
    components = actual.groupby("component")["node"].agg(sorted)
    assert sorted(components) == sorted(map(sorted, (chain, star, clique, self_loop)))


def test_similarity_search_finds_every_roll_call_with_a_near_duplicate(scattered):
    rng = Random(0)
    patterns = {}
    for vote_number in range(300):
        non_yes_members = rng.sample(range(150), rng.choice((3, 4, 4, 5, 6)))
        patterns[f"house-2021-{vote_number:03d}"] = {
            member: rng.choice(("no", "absent")) for member in non_yes_members
        }
    votes = pd.DataFrame(
        [
            (
                roll_call,
                117,
                int(roll_call[-3:]),
                f"M{member:06d}",
                non_yes_stances.get(member, "yes"),
            )
            for roll_call, non_yes_stances in patterns.items()
            for member in range(150)
        ],
        columns=["roll_call_id", "congress", "vote_number", "member_id", "stance"],
    )
    distances = {
        (
            a,
            b,
            sum(
                patterns[a].get(member) != patterns[b].get(member)
                for member in patterns[a] | patterns[b]
            ),
        )
        for a in patterns
        for b in patterns
    }
    near_duplicates = {
        (a, b, distance) for a, b, distance in distances if a != b and distance <= 4
    }
    actual = to_sorted_tuples(
        similarity.similar_roll_calls(scattered.createDataFrame(votes), max_searching=5)
    )
    assert 0 < len(actual) < len(patterns)
    assert set(actual) <= near_duplicates
    assert [roll_call for roll_call, _, _ in actual] == sorted(
        {roll_call for roll_call, _, _ in near_duplicates}
    )


def test_candidate_pairs_are_bounded_for_near_unanimous_votes(spark, monkeypatch):
    candidate_counts = []
    original_nearest = similarity._nearest

    def spy_nearest(candidates, max_distance):
        candidate_counts.append(candidates.count())
        return original_nearest(candidates, max_distance)

    monkeypatch.setattr(similarity, "_nearest", spy_nearest)
    absentees = array(*(pmod(xxhash64("id", lit(seed)), lit(435)) for seed in range(6)))
    votes = spark.range(2000).select(
        *(
            col("id").cast("string").alias("roll_call_id"),
            col("id").alias("vote_number"),
        ),
        *(lit(117).alias("congress"), lit("yes").alias("stance")),
        explode(array_except(sequence(lit(0), lit(434)), absentees)).alias("member_id"),
    )
    similarity.similar_roll_calls(votes)
    # On average, expect fewer than one comparison for each of a roll call's 35 initial buckets.
    assert sum(candidate_counts) < 35 * 2000
