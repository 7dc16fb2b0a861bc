"""Test the corpus pipeline on sample data with injected duplicates, and on edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from floortally.llm.corpus import Corpus
from floortally.workspace import run_concurrently, staged
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import get_sample_folder, to_sorted_tuples


def test_each_stage_retains_expected_documents(spark):
    corpus = Corpus(spark, get_sample_folder("sf0.01"))
    docs_df, labels = corpus.table("documents"), to_sorted_tuples(
        corpus.table("labels"), "doc_id", "quality", "toxic"
    )
    duplicates_df = docs_df.filter("doc_id < 200").selectExpr(
        "doc_id + 5000", "text || '  '", "lang", "source", "n_chars + 2"
    )
    docs_df, id_counts_by_stage = docs_df.union(duplicates_df), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus.table("documents").dtypes
        docs_df = staged(stage(spark, docs_df, corpus.folder))
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")
        )

    def get_retention_rate(stage_name, target_labels):
        doc_ids = [
            doc_id for doc_id, *doc_labels in labels if doc_labels == target_labels
        ]
        return sum(
            doc_id in id_counts_by_stage[stage_name] for doc_id in doc_ids
        ) / len(doc_ids)

    assert get_retention_rate("quality", [0, 0]) < 0.05
    assert get_retention_rate("toxicity", [1, 1]) < 0.3
    assert get_retention_rate("toxicity", [1, 0]) > 0.95
    assert (
        max(id_counts_by_stage["near_duplicates"])
        < 5000
        <= max(id_counts_by_stage["toxicity"])
    )
    assert (
        id_counts_by_stage["mixing"].keys()
        < id_counts_by_stage["near_duplicates"].keys()
    )
    assert max(id_counts_by_stage["mixing"].values()) in (2, 3)
    assert id_counts_by_stage["encoding"] == id_counts_by_stage["mixing"]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_and_empty_input(spark, name):
    edge_case_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, EDGE_CASE_TEXTS[3]),
            (None, "Without an id, but with words.", "web"),
        ],
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_result, empty_result = run_concurrently(
        spark,
        lambda: stage(spark, edge_case_df, get_sample_folder()).toArrow(),
        lambda: stage(spark, edge_case_df.limit(0), get_sample_folder()).toArrow(),
    )
    expected_columns = (
        ["doc_id", "source", "ids", "n_tokens", "decoded_sha256"]
        if name == "encoding"
        else edge_case_df.columns
    )
    assert (
        edge_case_result.column_names == empty_result.column_names == expected_columns
    )
    assert empty_result.num_rows == 0
    blank_doc_ids = sorted(
        doc_id
        for doc_id in edge_case_result["doc_id"].to_pylist()
        if doc_id in (0, 1, 2)
    )
    assert blank_doc_ids == {"quality": [], "near_duplicates": [0], "mixing": []}.get(
        name, [0, 1, 2]
    )


def test_end_to_end_run_produces_token_ids(spark):
    rows = to_sorted_tuples(
        corpus_pipeline.run(spark, get_sample_folder()), "ids", "n_tokens"
    )
    assert rows
    assert all(len(token_ids) == n_tokens > 0 for token_ids, n_tokens in rows)
