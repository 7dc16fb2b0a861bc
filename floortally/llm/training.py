"""Bounded, deterministic text sampling for classifier training."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    crc32,
    getbit,
    lit,
    octet_length,
    when,
    xxhash64,
)

from floortally.llm.batches import make_arrow_udf, sanitize_text
from floortally.llm.ngrams import Indicators
from floortally.workspace import staged


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a sample's number of distinct ``texts`` and total ``text_bytes``."""

    texts: int
    text_bytes: int


def is_held_out(doc_id: Column | str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document belongs to the held-out evaluation fold."""
    return crc32(concat_ws("", doc_id)) % num_folds == 0


def build_document_index(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return each document's ``text_key``, ``text_bytes`` and ``label``, without shuffling the text.

    The label is null if ``labels`` has no valid (0 or 1) label for the ``doc_id``, or has conflicting ones.
    """
    resolved_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
    )
    texts = documents.select(
        "doc_id", _text_key(), octet_length(sanitize_text("text")).alias("text_bytes")
    )
    return staged(texts.join(staged(resolved_labels), "doc_id", "left").drop("doc_id"))


def draw_samples(
    documents: DataFrame,
    strata: Sequence[tuple[DataFrame, SampleLimits]],
    featurize: Callable[[pa.Array], Indicators],
) -> list[DataFrame]:
    """Return ``text_key`` and ``features`` for a sample from each stratum of :func:`build_document_index`.

    Full texts are sampled by hash, so duplicates count once and the sample is independent of ids and partitioning.
    """
    strata_masks = Counter()
    for stratum, (texts, limits) in enumerate(strata):
        strata_masks.update(
            dict.fromkeys(_sample_text_keys(texts, limits), 1 << stratum)
        )
    sampled_keys = pa.table(
        {
            "text_key": np.fromiter(strata_masks, np.int64),
            "strata": np.fromiter(strata_masks.values(), np.int64),
        }
    )
    featurize_udf = make_arrow_udf(
        lambda: lambda texts: featurize(texts).to_arrow(), "array<int>"
    )
    sampled_df = staged(
        documents.select(_text_key(), sanitize_text("text").alias("text"))
        .join(
            broadcast(documents.sparkSession.createDataFrame(sampled_keys)), "text_key"
        )
        .distinct()
        .select("text_key", "strata", featurize_udf("text").alias("features"))
    )
    return [
        sampled_df.filter(getbit("strata", lit(stratum)) == 1).drop("strata")
        for stratum in range(len(strata))
    ]


def collected(sample: DataFrame) -> list[np.ndarray]:
    """Collect each text's features in ``text_key`` order, as zero-copy views that later splits can share."""
    table = sample.toArrow()
    features = [row.values.to_numpy() for row in table["features"]]
    return [features[index] for index in np.argsort(table["text_key"])]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _text_key() -> Column:
    return xxhash64(sanitize_text("text")).alias("text_key")


def _sample_text_keys(texts: DataFrame, limits: SampleLimits) -> Iterator[int]:
    remaining_bytes = limits.text_bytes
    for key, size in (
        texts.select("text_key", "text_bytes")
        .distinct()
        .orderBy("text_key")
        .take(limits.texts)
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            yield key
