"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic text but rarely label clean text. Unlabelled text mixes both classes, so the risk
on clean text is estimated as the negative-class loss on unlabelled text minus ``prior`` times that loss
on toxic text. Overfitting drives this estimate below zero, which is impossible for a true risk, so training
then takes a gradient ascent step on it instead (Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).
"""

from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, explode, greatest, lit, log

from floortally.llm.batches import make_arrow_udf, sanitize_text
from floortally.llm.ngrams import Indicators, Tokens
from floortally.llm.training import (
    SampleLimits,
    build_document_index,
    collected,
    draw_samples,
    sigmoid,
)
from floortally.workspace import staged

TOXICITY_THRESHOLD = 0.5
TOXIC_SAMPLE_BOUND = SampleLimits(texts=4_000, text_bytes=12 << 20)
UNLABELLED_SAMPLE_BOUND = SampleLimits(texts=12_000, text_bytes=36 << 20)
# Assumed fraction of toxic texts when no prior is given and it cannot be estimated from the labels.
DEFAULT_PRIOR = 0.1

_STEM_LENGTHS = (4, 5, 6, 7)
# A feature's log-likelihood ratio must be at least this factor times the log of the number of candidates.
_EVIDENCE = 0.4
_WEIGHT_DECAY = 1e-5
_LEARNING_RATE = 0.1
_EPOCHS = 300


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic model over ``cues``, the hashed word and stem features that indicate toxicity."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1, higher if more likely toxic. Null and empty texts get the lowest score."""
        return make_arrow_udf(lambda: self._scores, "double")(sanitize_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                word_features(texts).within(self.cues).times(self.weights) + self.bias
            )
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    prior: float | None = None,
    toxic_limits: SampleLimits = TOXIC_SAMPLE_BOUND,
    unlabelled_limits: SampleLimits = UNLABELLED_SAMPLE_BOUND,
) -> ToxicityClassifier:
    """Fit a classifier on bounded samples of the documents labelled 1 and of all documents, treated as unlabelled.

    Labels of 0 are only used to estimate ``prior`` if it is not given. Documents with null ids or with
    null or conflicting labels count as unlabelled, and texts are deduplicated. With no positive examples,
    every text scores 0. Only ``doc_id``, ``text`` and the label column are read.
    """
    texts = build_document_index(documents, labels, label_col)
    strata = [
        (texts.filter(col("label") == 1), toxic_limits),
        (texts, unlabelled_limits),
    ]
    toxic, unlabelled = draw_samples(documents, strata, word_features)
    if toxic.isEmpty() or unlabelled.isEmpty():
        return ToxicityClassifier(np.zeros(0, np.int32), np.zeros(0), -np.inf)
    if prior is None:
        positive_rate = texts.dropna().distinct().agg(avg("label")).first()[0]
        prior = positive_rate if positive_rate < 1 else DEFAULT_PRIOR
    feature_ids = select_toxic_features(toxic, unlabelled, prior)
    filter_features = make_arrow_udf(
        lambda: lambda batch: Indicators.from_arrow(batch)
        .within(feature_ids)
        .to_arrow(),
        "array<int>",
    )
    samples = (
        collected(sample.withColumn("features", filter_features("features")))
        for sample in (toxic, unlabelled)
    )
    return ToxicityClassifier(
        feature_ids,
        *minimize_nnpu_risk(*map(Indicators.of_rows, samples), prior, len(feature_ids)),
    )


def filter_toxic_documents(
    documents: DataFrame,
    model: ToxicityClassifier,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score() < threshold)


def word_features(texts: pa.Array) -> Indicators:
    """Return binary features for the presence and repetition of words and word stems in each text."""
    tokens = Tokens(texts)
    occurrences = [
        tokens.ngrams(tokens.spellings, 1),
        *map(tokens.stems, _STEM_LENGTHS),
    ]
    return Indicators.of(len(texts), occurrences, bits=30, repeats=True)


def select_toxic_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Select features significantly overrepresented in toxic text, with P(toxic | feature) above 0.5 and ``prior``."""
    n_toxic = toxic.count()
    n_unlabelled = unlabelled.count()
    feature = explode("features").alias("feature")
    counts = staged(
        toxic.select(feature, lit(True).alias("is_toxic"))
        .union(unlabelled.select(feature, lit(False)))
        .groupBy("feature")
        .agg(
            count_if("is_toxic").alias("examples"),
            count_if(~col("is_toxic")).alias("others"),
        )
        .filter(col("examples") > 1)
    )
    toxic_count = col("examples")
    toxic_freq = toxic_count / (n_toxic + 1)
    base_freq = greatest((col("others") + 0.5) / (n_unlabelled + 1), prior * toxic_freq)
    log_likelihood_ratio = toxic_count * log(toxic_freq / base_freq) + (
        n_toxic - toxic_count
    ) * log((1 - toxic_freq) / (1 - base_freq))
    is_mostly_toxic = prior * toxic_freq / base_freq > max(prior, 0.5)
    selected_df = counts.filter(
        is_mostly_toxic & (log_likelihood_ratio >= _EVIDENCE * log1p(counts.count()))
    )
    return np.sort(selected_df.select("feature").toArrow()["feature"])


def minimize_nnpu_risk(
    toxic: Indicators, unlabelled: Indicators, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimizing the nnPU risk with sigmoid loss, using Adam."""
    parameters = np.append(np.ones(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)

    def compute_clean_loss(texts: Indicators) -> tuple[float, np.ndarray]:
        scores = sigmoid(texts.times(parameters) + parameters[-1])
        logit_grads = scores * (1 - scores) / len(texts)
        return scores.mean(), np.append(
            texts.transposed_times(logit_grads, n_features), logit_grads.sum()
        )

    for epoch in range(1, _EPOCHS + 1):
        toxic_loss, toxic_grad = compute_clean_loss(toxic)
        unlabelled_loss, unlabelled_grad = compute_clean_loss(unlabelled)
        clean_risk = unlabelled_loss - prior * toxic_loss
        clean_grad = unlabelled_grad - prior * toxic_grad
        # A text's toxic-class and clean-class losses sum to 1, so their gradients are opposite.
        grad = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        grad[:-1] += _WEIGHT_DECAY * parameters[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**epoch)
            / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
