"""Test the toxicity and quality classifiers. All texts, including the insults, are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from floortally.llm import quality, queries, toxicity
from floortally.llm.corpus import Corpus
from floortally.llm.ngrams import Indicators
from floortally.llm.training import (
    SampleLimits,
    build_document_index,
    draw_samples,
    is_held_out,
    sigmoid,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_prose, table
from tests.support import get_sample_folder, to_sorted_tuples

INSULTS = ("blorgh", "Zibbit", "snarfle")


def make_toxic_text(rng):
    return f"{random_prose(rng, 20)} “{rng.choice(INSULTS)}” {random_prose(rng, 20)} {rng.choice(INSULTS)}!"


def make_low_quality_text(rng):
    words = random_prose(rng, 12).split()
    return rng.choice(
        (
            " | ".join(words),
            " ".join(f"{word} " * 5 for word in words),
            "!! ".join(words).upper(),
        )
    )


def make_indicators(rows):
    return Indicators.of_rows([np.flatnonzero(row) for row in rows])


def score_texts(spark, model, texts):
    return [
        score
        for _, score in to_sorted_tuples(
            documents(spark, enumerate(texts)).select("doc_id", model.score())
        )
    ]


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", list(rows)).withColumn(
        "quality", col("toxic")
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train on positive-unlabelled data: 20% of the texts are toxic, half of those are labelled, none are labelled clean."""
    rng = Random(1)
    texts = [
        make_toxic_text(rng) if doc_id % 5 == 0 else random_prose(rng, 40)
        for doc_id in range(600)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[1])]
    label_rows = [(doc_id, 1) for doc_id in range(0, 600, 10)] + [
        (0, 1),
        (None, 1),
        (1, None),
    ]
    return toxicity.train(documents(spark, rows), labels(spark, label_rows), prior=0.2)


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = Random(2)
    texts = [
        random_prose(rng, 40) if doc_id % 4 else make_low_quality_text(rng)
        for doc_id in range(300)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[1])]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (300, 0),
        (None, 1),
        (1, None),
        (2, 0),
    ]
    return quality.train(documents(spark, rows), labels(spark, label_rows))


def test_toxicity_model_learns_without_negative_labels(spark, toxicity_model):
    rng = Random(3)
    texts = [make_toxic_text(rng) for _ in range(40)] + [
        random_prose(rng, 90) for _ in range(40)
    ]
    scores = score_texts(spark, toxicity_model, texts)
    assert min(scores[:40]) >= 0.5 > max(scores[40:])


def test_detects_inflected_insults_at_end_of_long_text(spark, toxicity_model):
    clean_text = random_prose(Random(4), 200_000)
    scores = score_texts(
        spark, toxicity_model, [clean_text, f"{clean_text} BLORGHS—snarfled"]
    )
    assert scores[0] < 0.5 <= scores[1]


def test_nnpu_keeps_negative_class_risk_non_negative():
    # Each positive example has a unique feature, so the model could memorize all of them.
    toxic = make_indicators(np.eye(30))
    unlabelled = make_indicators(np.zeros((90, 30)))
    weights, bias = toxicity.minimize_nnpu_risk(toxic, unlabelled, 0.3, 30)
    assert sigmoid(np.array(bias)) - 0.3 * sigmoid(weights + bias).mean() > -0.03


def test_quality_model_classifies_unseen_texts(spark, quality_model):
    rng = Random(5)
    scores = score_texts(
        spark,
        quality_model,
        [random_prose(rng, 60) for _ in range(40)]
        + [make_low_quality_text(rng) for _ in range(40)],
    )
    assert min(scores[:40]) >= quality.QUALITY_THRESHOLD > max(scores[40:])


def test_log_count_ratios():
    ratios = quality.compute_log_count_ratios(
        good=[[0, 1, 2], [0], [0, 1]], bad=[[1], [1]]
    )
    assert ratios[:3] == pytest.approx(
        [np.log(4 / 7 / (1 / 4)), np.log(3 / 7 / (3 / 4)), 0]
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = (rng.random((80, 6)) < 0.5) * rng.normal(size=6)
    targets = np.where(
        features @ rng.normal(size=6) + rng.normal(0, 0.5, 80) > 0, 1.0, -1.0
    )
    sparse_vectors = [(np.flatnonzero(row), row[row != 0]) for row in features]
    weights, bias = quality.dual_coordinate_descent(
        sparse_vectors, targets, 0.7, 6, 1e-6
    )

    def compute_loss(params):
        return (
            params @ params / 2
            + 0.7
            * np.maximum(0, 1 - targets * (features @ params[:-1] + params[-1])).sum()
        )

    optimum = np.append(weights, bias)
    assert all(
        compute_loss(optimum) <= compute_loss(optimum + perturbation) + 1e-5
        for perturbation in rng.normal(0, 0.01, (2000, 7))
    )


@pytest.mark.parametrize("features", [toxicity.word_features, quality.ngram_features])
def test_batched_features_match_unbatched_features(features):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] + ["word", "word"])
    unbatched = [
        features(texts[i : i + 1]).to_arrow()[0].as_py() for i in range(len(texts))
    ]
    assert features(texts).to_arrow().to_pylist() == unbatched


def test_edge_case_texts_get_valid_scores(spark, toxicity_model, quality_model):
    toxicity_scores, quality_scores = (
        score_texts(spark, model, EDGE_CASE_TEXTS)
        for model in (toxicity_model, quality_model)
    )
    assert all(0 <= score <= 1 for score in toxicity_scores + quality_scores)
    assert toxicity_scores[:3] == [min(toxicity_scores)] * 3
    assert quality_scores[:3] == [0, 0, 0]


def test_filters_preserve_columns_and_duplicates(spark, toxicity_model, quality_model):
    rng = Random(6)
    clean_row = (1, random_prose(rng, 40))
    input_df = documents(
        spark,
        [
            clean_row,
            clean_row,
            (None, make_toxic_text(rng)),
            (3, make_low_quality_text(rng)),
            (4, None),
        ],
    )
    for filtered_df, expected_ids in (
        (toxicity.filter_toxic_documents(input_df, toxicity_model), [1, 1, 3, 4]),
        (quality.filter_by_quality(input_df, quality_model), [None, 1, 1]),
    ):
        assert filtered_df.columns == input_df.columns
        assert [
            doc_id for (doc_id,) in to_sorted_tuples(filtered_df, "doc_id")
        ] == expected_ids


def test_training_handles_empty_and_single_class_input(spark):
    empty_df = documents(spark, [])
    two_docs_df = documents(spark, [(1, "a b"), (2, "c")])
    assert score_texts(spark, toxicity.train(empty_df, labels(spark, [])), ["a"]) == [0]
    assert score_texts(spark, quality.train(empty_df, labels(spark, [])), ["a"]) == [
        0.5
    ]
    assert score_texts(
        spark, quality.train(two_docs_df, labels(spark, [(1, 1), (2, 1)])), ["a"]
    ) == [pytest.approx(0.75)]
    assert (
        score_texts(
            spark, quality.train(two_docs_df, labels(spark, [(1, 1), (2, 0)])), []
        )
        == []
    )
    assert (
        score_texts(spark, toxicity.train(two_docs_df, labels(spark, [(1, 1)])), ["a"])[
            0
        ]
        < 0.5
    )


def test_samples_respect_row_and_size_limits(spark):
    input_df = documents(
        spark,
        [(doc_id, f"{doc_id % 50:010d}") for doc_id in range(100)]
        + [(100, "x " * 5000)],
    )
    index_df = build_document_index(input_df, labels(spark, []), "toxic")
    limits = (
        SampleLimits(7, 1 << 20),
        SampleLimits(100, 125),
        SampleLimits(100, 1 << 20),
    )
    samples = draw_samples(
        input_df, [(index_df, limit) for limit in limits], toxicity.word_features
    )
    assert [sample.count() for sample in samples] == [7, 12, 51]


@pytest.mark.parametrize(
    ("query", "label", "least_found"),
    [
        (queries.toxicity_scores, "toxic", 0.8),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_recall_and_false_positive_rate(spark, query, label, least_found):
    folder = get_sample_folder("sf0.1")
    scores_pdf = (
        query(spark, folder)
        .join(Corpus(spark, folder).table("labels"), "doc_id")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    positive_rates = scores_pdf[scores_pdf.held_out].groupby(label).predicted.mean()
    assert positive_rates[1] >= least_found
    assert positive_rates[0] <= 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    corpus = Corpus(spark, get_sample_folder())
    flipped_corpus = Corpus(spark, str(tmp_path))
    corpus.table("documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    corpus.table("labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert np.array_equal(
        corpus.quality_model().plane.weights,
        flipped_corpus.quality_model().plane.weights,
    )
    assert np.array_equal(
        corpus.toxicity_model().weights, flipped_corpus.toxicity_model().weights
    )
