"""Check that sketches, samples and similarity search stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand

from floortally.analysis import estimates
from floortally.sources.archive import Archive
from tests.support import assert_same_rows, grouped

VOTE_SIGNS = {"Yea": 1, "Aye": 1, "Yes": 1, "Nay": -1, "No": -1}


def test_margin_quantiles_are_within_rank_error_bound(results):
    margins = defaultdict(list)
    ballots = [
        ballot
        for ballot in results.defined("current_house_ballots").to_pylist()
        if ballot["vote"] in VOTE_SIGNS
    ]
    for (congress, _), cast_ballots in grouped(
        ballots, "congress", "roll_call_id"
    ).items():
        margins[congress].append(
            abs(sum(VOTE_SIGNS[ballot["vote"]] for ballot in cast_ballots))
            / len(cast_ballots)
        )
    quantiles = grouped(results.rows("approx_margin_quantiles"), "congress")
    assert quantiles.keys() == margins.keys()
    for congress, rows in quantiles.items():
        assert sorted(row["percentile"] for row in rows) == [5, 25, 50, 75, 95]
        size = len(margins[congress])
        for row in rows:
            ranks = [
                rank
                for rank, margin in enumerate(sorted(margins[congress]), 1)
                if margin == row["margin"]
            ]
            assert row["roll_calls"] == size
            assert (
                min(abs(rank - size * row["percentile"] / 100) for rank in ranks)
                <= 0.01 * size + 1
            )


def test_distinct_counts_are_within_five_percent(results):
    keys_by_period = defaultdict(list)
    for row in results.input("house_ballots"):
        for period in (f"{row['fetched_at']:%Y-%m}", f"{row['fetched_at']:%Y}", "all"):
            keys_by_period[period].append((row["roll_call_id"], row["ballot_name"]))
    counts = results.rows("approx_distinct_counts")
    assert sorted(row["period"] for row in counts) == sorted(keys_by_period)
    for row in counts:
        keys = keys_by_period[row["period"]]
        assert row["raw_rows"] == len(keys)
        assert row["roll_calls"] == pytest.approx(
            len({roll_call for roll_call, _ in keys}), rel=0.05, abs=1
        )
        assert row["ballots"] == pytest.approx(
            len({key for key in keys if key[1] is not None}), rel=0.05, abs=1
        )


def test_audit_sample_is_uniform_within_each_stratum(results):
    ballots = results.defined("current_house_ballots").to_pylist()
    strata = grouped(
        [ballot | {"party": (ballot["party"] or "")[:1]} for ballot in ballots],
        "congress",
        "party",
    )
    sample = grouped(results.rows("audit_sample"), "congress", "party")
    assert sample.keys() == strata.keys()
    for stratum, sampled in sample.items():
        population, columns = strata[stratum], (
            "roll_call_id",
            "ballot_pos",
            "ballot_name",
            "vote",
        )
        assert (
            len(sampled) == len(grouped(sampled, *columns)) == min(200, len(population))
        )
        assert {(row["stratum_size"], row["weight"]) for row in sampled} == {
            (len(population), len(population) / len(sampled))
        }
        population_by_key = grouped(population, *columns)
        sampled = [population_by_key[key][0] for key in grouped(sampled, *columns)]
        for column in ("vote_number", "ballot_pos"):
            sample_counts, population_counts = (
                Counter(row[column] for row in rows) for rows in (sampled, population)
            )
            cdf_diff = 0
            for value in sorted(population_counts):
                cdf_diff += sample_counts[value] / len(sampled) - population_counts[
                    value
                ] / len(population)
                assert abs(cdf_diff) <= 0.2


def test_audit_sample_ignores_row_order(spark, sample):
    shuffled_df = (
        Archive(spark, sample.folder)
        .table("house_ballots")
        .repartition(5)
        .sortWithinPartitions(rand(1))
    )
    assert_same_rows(estimates.audit_sample(shuffled_df), sample.of("audit_sample"))


def test_similarity_search_matches_every_roll_call_with_a_near_duplicate(results):
    expected_pairs = [
        pair
        for pair in results.defined("roll_call_twins").to_pylist()
        if pair["same_congress"]
    ]
    matches = results.rows("similar_roll_calls")
    assert sorted(row["roll_call_id"] for row in matches) == sorted(
        grouped(expected_pairs, "roll_call_id")
    )
    columns = ("roll_call_id", "twin_id", "distance")
    assert grouped(matches, *columns).keys() <= grouped(expected_pairs, *columns).keys()
