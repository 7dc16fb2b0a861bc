"""Text quality classifier using a linear support vector machine over naive Bayes features (NBSVM).

Each n-gram feature is scaled by its log-count ratio between good and bad texts (Wang and Manning,
"Baselines and Bigrams", 2012). The hinge loss is minimised by dual coordinate descent (Hsieh et al.,
"A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from floortally.llm.batches import make_arrow_udf, sanitize_text
from floortally.llm.ngrams import Indicators, Tokens
from floortally.llm.training import (
    SampleLimits,
    build_document_index,
    collected,
    draw_samples,
    sigmoid,
)

QUALITY_THRESHOLD = 0.3
CLASS_SAMPLE_BOUND = SampleLimits(texts=3_000, text_bytes=10 << 20)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3, 4)
# N-grams that occur in fewer sampled texts than this are too rare to generalise.
_MIN_DOC_FREQUENCY = 3
_TOLERANCE = 0.05
_CALIBRATION_FOLDS = 5
# With few labels, the calibration curve stays close to this prior slope and intercept.
_CALIBRATION_PRIOR = np.array([4.0, 0.0])
_CALIBRATION_REGULARIZATION = 1.0

# Texts holds one array of feature indices per text; SparseVector is a single text's (indices, values).
Texts = Sequence[np.ndarray]
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Hyperplane:
    """A linear decision boundary over binary features scaled by ``ratios`` and normalised to an L2 norm below 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, good: Texts, bad: Texts, cost: float) -> "Hyperplane":
        """Fit a hyperplane with ``good`` as the positive class."""
        ratios = compute_log_count_ratios(good, bad)
        vectors = []
        for features in (*good, *bad):
            active = features[ratios[features] != 0]
            vectors.append(
                (active, ratios[active] / np.sqrt(ratios[active] @ ratios[active] + 1))
            )
        weights, bias = dual_coordinate_descent(
            vectors, np.repeat([1.0, -1.0], [len(good), len(bad)]), cost, _NUM_FEATURES
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, texts: Indicators) -> np.ndarray:
        """Return the signed margin of each text, where positive means good."""
        values = self.ratios[texts.features]
        norms = np.sqrt(texts.row_sums(values * values) + 1)
        return texts.row_sums(values * self.weights[texts.features]) / norms + self.bias


@dataclass(frozen=True)
class QualityModel:
    """An SVM hyperplane with a logistic calibration curve that maps margins to scores."""

    plane: Hyperplane
    slope: float
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1, where higher is more likely good. Null, empty and blank texts score 0."""
        return make_arrow_udf(lambda: self._scores, "double")(sanitize_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = ngram_features(texts)
        scores = sigmoid(self.slope * self.plane.margins(features) + self.intercept)
        return pa.array(np.where(np.diff(features.offsets) > 0, scores, 0.0))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    sample_limits: SampleLimits = CLASS_SAMPLE_BOUND,
) -> QualityModel:
    """Train on a bounded sample from each class: documents labelled 1 (good) and 0 (bad).

    Null or conflicting labels and null ids are ignored, and texts are deduplicated. If either class
    has no examples, every non-blank text gets the same score: the smoothed fraction of good examples,
    or 0.5 with no examples at all. Only ``doc_id``, ``text`` and the label column are read.
    """
    labelled = build_document_index(documents, labels, label_col)
    strata = [
        (labelled.filter(col("label") == value), sample_limits) for value in (1, 0)
    ]
    return fit(*map(collected, draw_samples(documents, strata, ngram_features)), cost)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(model.score() >= threshold)


def ngram_features(texts: pa.Array) -> Indicators:
    """Extract binary token and token-shape n-gram features from each text."""
    tokens = Tokens(texts)
    shapes = tokens.shapes()
    word_ngrams = [tokens.ngrams(tokens.spellings, n) for n in _WORD_NGRAMS]
    return Indicators.of(
        len(texts),
        word_ngrams + [tokens.ngrams(shapes, n) for n in _SHAPE_NGRAMS],
        _FEATURE_BITS,
    )


def fit(good: Texts, bad: Texts, cost: float) -> QualityModel:
    """Fit the SVM on all examples, calibrating it on holdout margins from an SVM fitted without the holdout set."""
    if not good or not bad:
        zero_plane = Hyperplane(
            np.zeros(_NUM_FEATURES, np.float32),
            np.zeros(_NUM_FEATURES, np.float32),
            0.0,
        )
        return QualityModel(
            zero_plane, 0.0, float(np.log((len(good) + 1) / (len(bad) + 1)))
        )
    n_holdout_good = len(good) // _CALIBRATION_FOLDS
    n_holdout_bad = len(bad) // _CALIBRATION_FOLDS
    calibration_plane = Hyperplane.fit(good[n_holdout_good:], bad[n_holdout_bad:], cost)
    margins = calibration_plane.margins(
        Indicators.of_rows([*good[:n_holdout_good], *bad[:n_holdout_bad]])
    )
    return QualityModel(
        Hyperplane.fit(good, bad, cost),
        *_fit_calibration_curve(margins, np.arange(len(margins)) < n_holdout_good),
    )


def compute_log_count_ratios(good: Texts, bad: Texts) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative frequency in good versus bad texts."""
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for class_counts, texts in zip(counts, (good, bad)):
        for features in texts:
            class_counts[features] += 1
    is_frequent = counts[0] + counts[1] >= _MIN_DOC_FREQUENCY
    good_counts, bad_counts = counts[:, is_frequent] + 1
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    cost: float,
    n_features: int,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step solves exactly for one dual variable. Iterates over the examples that violate the KKT
    conditions until every violation is below ``tolerance``.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = np.zeros(len(vectors))
    permute = np.random.default_rng(0).permutation
    while True:
        gradients = (
            labels
            * (
                np.array([weights[features] @ values for features, values in vectors])
                + bias
            )
            - 1
        )
        violations = np.where(gradients > 0, alphas > 0, alphas < cost) * np.abs(
            gradients
        )
        if violations.max() < tolerance:
            return weights, float(bias)
        for row in permute(np.flatnonzero(violations)):
            features, values = vectors[row]
            gradient = labels[row] * (weights[features] @ values + bias) - 1
            new_alpha = min(
                max(alphas[row] - gradient / (values @ values + 1), 0.0), cost
            )
            step, alphas[row] = (new_alpha - alphas[row]) * labels[row], new_alpha
            weights[features] += step * values
            bias += step


def _fit_calibration_curve(margins: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit a logistic regression (Platt scaling) using a fixed Hessian bound, so every step lowers the loss."""
    design = np.column_stack([margins, np.ones(len(margins))])
    inv_hessian = np.linalg.inv(
        design.T @ design / 4 + _CALIBRATION_REGULARIZATION * np.eye(2)
    )
    params, step = _CALIBRATION_PRIOR, np.inf
    while np.abs(step).max() > 1e-6:
        step = inv_hessian @ (
            design.T @ (sigmoid(design @ params) - is_good)
            + _CALIBRATION_REGULARIZATION * (params - _CALIBRATION_PRIOR)
        )
        params = params - step
    return params.tolist()
