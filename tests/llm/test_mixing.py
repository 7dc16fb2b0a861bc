"""Test source mixing against hand-computed targets and a brute-force subset search."""

from itertools import product
from random import Random

import numpy as np
import pytest

from floortally.llm import mixing, queries
from floortally.llm.corpus import plan_standard_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import (
    evaluate_expression,
    grouped,
    get_sample_folder,
    to_sorted_tuples,
)


def test_fit_budget_finds_closest_sum_for_small_budgets():
    rng = Random(0)
    for seed in range(300):
        lengths = np.array(rng.sample(range(60), rng.randint(1, 4)))
        counts = np.array([rng.randint(1, 6) for _ in lengths])
        budget = rng.randint(0, int(lengths @ counts))
        selected_counts = mixing.fit_budget(lengths, counts, budget, seed)
        subset_sums = {
            int(lengths @ subset)
            for subset in product(*(range(count + 1) for count in counts))
        }
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert lengths @ selected_counts == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(20_000)
    counts = 10**10 // (lengths + 10)
    budget = int(lengths @ counts) // 3
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts[1:] / counts[1:] == pytest.approx(1 / 3, abs=1e-3)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    assert evaluate_expression(spark, mixing.word_count, EDGE_CASE_TEXTS) == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Edge-case documents. Sources in order: B (10 words), a (20), é (150), null (20). ID 5 is duplicated."""
    sizes_by_source = {
        "B": [4, 6],
        "a": [20],
        "é": [100, 30, 10, None, 0],
        None: [13, 7],
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, None if size is None else "w " * size, source)
        for doc_id, (source, size) in enumerate(rows)
    ]
    return documents(spark, [*rows, rows[5], (None, None, None)])


@pytest.fixture(scope="module")
def odd_plan(odd_documents):
    return plan_standard_mix(odd_documents)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(odd_plan):
    assert to_sorted_tuples(
        odd_plan, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 0, 20, 60, 0),
        (0, 4, 10, 30, 12),
        (1, 6, 10, 30, 18),
        (2, 20, 20, 60, 60),
        (3, 100, 150, 50, 0),
        (4, 30, 150, 50, 30),
        (5, 20, 150, 50, 20),
        (6, 0, 150, 50, 0),
        (7, 0, 150, 50, 0),
        (8, 13, 20, 60, 39),
        (9, 7, 20, 60, 21),
    ]


def test_apply_mix_repeats_and_drops_whole_rows(odd_documents, odd_plan):
    mixed_df = mixing.apply_mix(odd_documents, odd_plan)
    assert mixed_df.columns == odd_documents.columns
    assert dict(to_sorted_tuples(mixed_df.groupBy("doc_id").count())) == {
        None: 3,
        0: 3,
        1: 3,
        2: 3,
        4: 1,
        5: 2,
        8: 3,
        9: 3,
    }


def test_seeded_sampling_of_equal_length_documents_is_independent_of_partitioning(
    spark,
):
    def sample_doc_ids(session, seed):
        docs_df = documents(
            session, [(doc_id, "a b c", "hot") for doc_id in range(1000)]
        )
        weights_df = table(
            session, "source string, weight double", [("hot", 1.0), ("absent", 9.0)]
        )
        return to_sorted_tuples(
            mixing.plan_mix(docs_df, weights_df, budget_share=0.301, seed=seed).filter(
                "copies > 0"
            ),
            "doc_id",
        )

    uncoalesced_session = spark.newSession()
    uncoalesced_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    sampled_ids = sample_doc_ids(uncoalesced_session, 0)
    assert len(sampled_ids) == 301
    assert sample_doc_ids(spark, 0) == sampled_ids != sample_doc_ids(spark, 1)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert mixing.apply_mix(empty_df, plan_standard_mix(empty_df)).count() == 0


def test_every_source_meets_its_target_word_count_on_sample_data(spark):
    rows = queries.source_mix(spark, get_sample_folder("sf0.1")).toArrow().to_pylist()
    source_groups = grouped(rows, "source").values()
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    assert all(
        abs(sum(row["taken"] for row in group) - group[0]["target"]) <= 0.5
        for group in source_groups
    )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
