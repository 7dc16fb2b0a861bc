"""Near-duplicate document detection using SimHash and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within an
even smaller distance. Each fingerprint is therefore indexed by its segment values and probes a small
Hamming ball around each value. Candidates are then verified against the full distance, with no false
negatives (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014).
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from floortally.llm.batches import make_arrow_udf
from floortally.llm.cells import ComparisonSpec, LinkPredicate, find_linked_components
from floortally.workspace import staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_ROWS = 4096

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
# Above this many distinct fingerprints, random collisions overload the cells of three 21-bit segments.
_THREE_SEGMENT_THRESHOLD = 1 << 28


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in the XXH64 of more than half of the shingles. Text is split on ASCII
    whitespace and A-Z is lowercased. Text with fewer than ``shingle_words`` words forms a single
    shingle. Null, empty or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return make_arrow_udf(lambda: fingerprint_batch, "long")(
        concat(text).cast("binary")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Texts without words are matched like any others. Duplicate rows are preserved and other columns are
    ignored. ``component_id`` is null only if every id in the component is null.
    """
    hashed_df = staged(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    components = _min_per_component(
        hashed_df, col("doc_id"), max_distance
    ).withColumnRenamed("smallest", "component_id")
    return hashed_df.join(staged(components), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id (nulls last) in each component.

    Ties on id are broken by a hash of the row. All columns are preserved.
    """
    key = struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", xxhash64("text").alias("text_key")
    ).alias("key")
    hashed_df = staged(
        documents.select(key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    min_keys = (
        _min_per_component(hashed_df, col("key"), max_distance)
        .select(to_json("smallest").alias("key"))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    # The join and the window share one shuffle of the texts.
    matched_df = documents.select(
        to_json(key).alias("key"), struct("*").alias("row")
    ).join(staged(min_keys), "key")
    return (
        matched_df.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Label each distinct ``fingerprint`` with its connected ``component``, linking pairs within ``max_distance``.

    A smaller ``num_segments`` means more probes and fewer random collisions. It does not affect the result.
    """
    num_segments = num_segments or (
        3 if fingerprints.count() <= _THREE_SEGMENT_THRESHOLD else 2
    )

    def make_distance_predicate(batch: pa.RecordBatch) -> LinkPredicate:
        bits = batch["node"].to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(bits[left, None] ^ bits[right])
            <= max_distance
        )

    index = _build_multi_index(fingerprints, max_distance, num_segments)
    components = find_linked_components(
        index, ComparisonSpec(make_distance_predicate, cell_rows)
    ).toDF("fingerprint", "component")
    joined_df = fingerprints.join(components, "fingerprint", "left")
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _min_per_component(df: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` with its component's ``smallest`` value. Identical fingerprints are merged first."""
    nodes = staged(df.groupBy("fingerprint").agg(F.min(value).alias("own")))
    nodes = staged(find_fingerprint_components(nodes, max_distance))
    min_values = staged(nodes.groupBy("component").agg(F.min("own").alias("smallest")))
    return nodes.join(min_values, "component", "left").select("fingerprint", "smallest")


def _build_multi_index(
    fingerprints: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each fingerprint's index cells. For neighbouring segment values, only the larger probes the smaller."""
    segment_structs = []
    for segment, (low, high) in enumerate(
        pairwise(64 - 64 * i // num_segments for i in range(num_segments, -1, -1))
    ):
        # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
        radius = (max_distance - segment) // num_segments
        bit_flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(high - low), count)
        )
        flip_masks = lit([sum(1 << bit for bit in bits) for bits in bit_flips]).cast(
            "array<long>"
        )
        value = shiftrightunsigned("fingerprint", low).bitwiseAND(
            (1 << (high - low)) - 1
        )
        segment_structs.append(
            struct(
                lit(segment).alias("segment"),
                value.alias("value"),
                flip_masks.alias("ball"),
            )
        )
    probe_value = col("value").bitwiseXOR(col("flip"))
    return (
        fingerprints.select(
            col("fingerprint").alias("node"), inline(array(*segment_structs))
        )
        .withColumn("flip", explode("ball"))
        .filter(probe_value <= col("value"))
        .select(
            (probe_value * num_segments + col("segment")).alias("cell"),
            "node",
            (col("flip") == 0).alias("is_listed"),
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    bit_counts = np.zeros(64, np.int64)
    for chunk_start in range(0, len(starts), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(normalized[start:end], _HASH_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)), "little", signed=True
    )
