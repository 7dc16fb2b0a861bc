"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from floortally.llm import queries, simhash
from floortally.llm.cells import ComparisonSpec, find_linked_components
from floortally.llm.corpus import Corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    reference_components,
    table,
)
from tests.support import grouped, get_sample_folder, to_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within(fingerprints, max_distance):
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def reference_groups(rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return sorted(
        zip(
            doc_ids,
            fingerprints,
            reference_components(doc_ids, within(fingerprints, 4)),
        )
    )


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    rng = Random(0)
    originals = [random_prose(rng, 300) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
        *(f"{rng.choice(originals)} {i}" for i in range(60)),
    ]
    rows = [*enumerate(texts, -5), (-5, None)]
    actual = to_sorted_tuples(simhash.near_duplicates(documents(spark, rows)))
    assert sorted(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == reference_groups(rows)


@pytest.mark.parametrize(
    ("distance", "segments", "cell_rows"),
    [(4, 3, 4096), (4, 3, 8), (4, 2, 64), (1, 4, 4096)],
)
def test_components_match_reference_across_segment_counts_and_cell_sizes(
    spark, distance, segments, cell_rows
):
    rng, fingerprints = Random(1), [0, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(
            rng.choice((range(64), range(44, 64))), rng.randint(1, 6)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted({value - (value >> 63 << 64) for value in fingerprints})
    nodes_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    ).select("fingerprint")
    components = grouped(
        to_sorted_tuples(
            simhash.find_fingerprint_components(nodes_df, distance, segments, cell_rows)
        ),
        1,
    ).values()
    assert sorted(
        (value, component[0][0]) for component in components for value, _ in component
    ) == list(
        zip(
            fingerprints,
            reference_components(fingerprints, within(fingerprints, distance)),
        )
    )


def test_comparison_count_is_linear_for_large_group_in_one_cell(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all_pairs(left, right):
        comparison_count.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    index_df = spark.range(6000).selectExpr(
        "id % 2 AS cell", "id div 2 AS node", "true AS is_listed"
    )
    components_df = find_linked_components(
        index_df, ComparisonSpec(lambda batch: match_all_pairs, group_rows=50)
    )
    assert to_sorted_tuples(components_df.groupBy("component").count(), "count") == [
        (3000,)
    ]
    assert comparison_count.value < 6000 * 50 * 2


def test_remove_near_duplicates_keeps_one_row_per_group(spark):
    text = random_prose(Random(2), 2000)
    rows = [
        (None, text),
        (7, text),
        (3, f"{text} end", "a"),
        (3, f"{text} end", "b"),
        (3, "other"),
        (None, "alone"),
    ]
    input_df = documents(spark, [*rows, (9, None), (8, " "), (8, " ")])
    deduplicated_df = simhash.remove_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == to_sorted_tuples(
        [(None, "alone"), (3, f"{text} end"), (3, "other"), (8, " ")]
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_groups_match_reference_on_sample_data(spark):
    folder = get_sample_folder("sf0.01")
    groups = reference_groups(
        to_sorted_tuples(Corpus(spark, folder).table("documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert to_sorted_tuples(queries.simhash_duplicates(spark, folder)) == expected
