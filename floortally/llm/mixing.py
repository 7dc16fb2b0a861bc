"""Mix sources to target weights, sampling whole documents to match each source's word budget.

Each source is first repeated for as many full epochs as its target allows. Filling the remaining budget
is a subset-sum problem in which documents of equal length are interchangeable. It is therefore solved
on the source's length histogram, and a seeded hash then samples that many documents of each length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from floortally.llm.batches import lengths_to_offsets
from floortally.operators.sequences import Ordering, with_running_sums
from floortally.workspace import staged

# The portion of the remaining budget reserved for the knapsack solver. The rest is allocated
# proportionally across lengths, which preserves the length distribution and keeps the DP table small.
MAX_KNAPSACK_BUDGET = 1 << 16

_LENGTH_BLOCK_KEYS = ["source_key", "size", "block"]


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0))


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"all": lit(0), "is_null": isnull("source")})
    )
    ranked = with_running_sums(
        sources, Ordering(["all"], ["is_null", "source"]), place=lit(1)
    )
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``size``, ``source_size``, ``target``, ``copies`` and the size ``taken`` per ``doc_id`` and ``source``.

    The budget is ``budget_share`` of the total size, allocated to sources by ``weight``. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. ``size`` defaults to the word count.

    A null source is treated as its own group, and sources without a positive weight are not sampled.
    Null and empty texts have size 0 and are only included in full epochs. Rows with the same id and
    source (null-safe) form one document: their sizes are summed and they are sampled together.
    ``seed`` breaks ties between documents of equal length. Other columns are ignored.
    """
    size = greatest(word_count() if size is None else size, lit(0)).cast("long")
    doc_sizes = documents.select("doc_id", "source", size.alias("size")).groupBy(
        "doc_id", "source"
    )
    doc_sizes = staged(doc_sizes.agg(F.sum("size").alias("size")))
    # Range partitioning on the hash spreads a skewed source, or even a single length, over as many tasks as needed.
    partitioned = staged(
        doc_sizes.withColumns(
            {"source_key": _source_key(), "lot": xxhash64(lit(seed), "doc_id")}
        )
        .repartitionByRange("source_key", "size", "lot")
        .sortWithinPartitions("source_key", "size", "lot", "doc_id")
        .withColumns(
            {"block": spark_partition_id(), "place": monotonically_increasing_id()}
        )
        .drop("lot")
    )
    counts = staged(
        partitioned.groupBy(*_LENGTH_BLOCK_KEYS).agg(
            F.count("*").alias("count"), F.min("place").alias("first")
        )
    )
    targets = _compute_targets(counts, weights, budget_share, max_epochs)
    blocks = counts.join(targets, "source_key")

    def add_source_quotas(source_blocks: pa.Table) -> pa.Table:
        return _add_quotas(source_blocks, seed)

    schema = blocks.withColumn("quota", lit(None).cast("long")).schema.simpleString()
    quotas = blocks.groupBy("source_key").applyInArrow(add_source_quotas, schema)
    is_sampled = col("place") - col("first") < col("quota")
    return (
        partitioned.join(quotas, _LENGTH_BLOCK_KEYS, "left")
        .withColumn("copies", col("epochs") + is_sampled.cast("long"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            expr("copies * size AS taken"),
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row according to its document's ``copies`` in the plan, preserving all columns."""
    join_key = struct("doc_id", "source").alias("key")
    sampled = plan.filter(col("copies") > 0).select(join_key, "copies")
    joined = documents.select(join_key, struct("*").alias("row")).join(
        staged(sampled), "key"
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select, up to ``counts``, so their lengths sum to ``budget``.

    The result is optimal for budgets up to ``MAX_KNAPSACK_BUDGET``. Above that, it is optimal given
    the proportional allocation, and the error is at most half the length of the longest document.
    """
    order = np.random.default_rng(seed).permutation(np.flatnonzero(lengths))
    selected = np.zeros(len(lengths), np.int64)
    proportional_budget = max(budget - MAX_KNAPSACK_BUDGET, 0)
    total_size = int(lengths @ counts)
    cumulative_size = allocated = 0
    for idx, length, count in zip(
        order, lengths[order].tolist(), counts[order].tolist()
    ):
        cumulative_size += length * count
        selected[idx] = min(
            (cumulative_size * proportional_budget // total_size - allocated) // length,
            count,
        )
        allocated += length * int(selected[idx])
    selected[order] += solve_bounded_knapsack(
        lengths[order], (counts - selected)[order], budget - allocated
    )
    return selected


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the item count per length whose total is closest to ``budget``, preferring the smaller total on ties.

    Lengths must be positive. Uses binary splitting: items of each length are grouped into bundles
    of 1, 2, 4 and so on, which can be combined to form any count.
    """
    bundles = [
        (length_idx, min(1 << power, int(counts[length_idx]) - (1 << power) + 1))
        for power in range(int(counts.max(initial=0)).bit_length())
        for length_idx in np.flatnonzero(counts >= 1 << power)
    ]
    # For each sum, the index of the first bundle that makes it reachable.
    backpointers = np.full(
        budget + min(budget, lengths.max(initial=0)) + 1, -1, np.int32
    )
    backpointers[0] = len(bundles)
    for bundle_idx, (length_idx, n_items) in enumerate(bundles):
        if backpointers[budget] >= 0:
            break
        weight = n_items * int(lengths[length_idx])
        backpointers[weight:][
            (backpointers[:-weight] >= 0) & (backpointers[weight:] < 0)
        ] = bundle_idx

    reachable_sums = np.flatnonzero(backpointers >= 0)
    remaining = reachable_sums[np.abs(reachable_sums - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while remaining:
        length_idx, n_items = bundles[backpointers[remaining]]
        selected[length_idx] += n_items
        remaining -= n_items * lengths[length_idx]
    return selected


def _source_key() -> Column:
    return to_json(struct("source"))


def _compute_targets(
    counts: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a ``remaining`` budget."""
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = staged(
        counts.groupBy("source_key")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .join(weights, "source_key", "left")
    )
    size = col("source_size")
    weight = greatest("weight", lit(0.0))

    # Water-filling: redistribute the budget that capped sources can't use until no further source hits its cap.
    budget_per_weight = 0.0
    while True:
        is_capped = size * max_epochs <= weight * budget_per_weight
        remaining_budget = F.sum(size) * budget_share - F.sum(
            when(is_capped, size * max_epochs).otherwise(0)
        )
        next_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_per_weight is None or next_per_weight <= budget_per_weight:
            break
        budget_per_weight = next_per_weight

    targets = sources.select(
        "source_key",
        size,
        least(size * max_epochs, weight * budget_per_weight).alias("target"),
    )
    epochs = expr("cast(target AS long) div greatest(source_size, 1)")
    return staged(
        targets.withColumns(
            {
                "epochs": epochs,
                "remaining": F.round("target").cast("long") - epochs * size,
            }
        )
    )


def _add_quotas(blocks: pa.Table, seed: int) -> pa.Table:
    """Add a ``quota`` column with the number of documents to sample per length and block of one source.

    A source of n words has fewer than sqrt(2n) + 1 distinct lengths.
    """
    blocks = blocks.sort_by([("size", "ascending"), ("block", "ascending")])
    block_counts = blocks["count"].to_numpy()
    lengths, first_blocks, length_indices = np.unique(
        blocks["size"], return_index=True, return_inverse=True
    )
    selected = fit_budget(
        lengths,
        np.add.reduceat(block_counts, first_blocks),
        blocks["remaining"][0].as_py(),
        seed,
    )
    block_offsets = lengths_to_offsets(block_counts)[:-1]
    quota = (selected + block_offsets[first_blocks])[length_indices] - block_offsets
    return blocks.append_column("quota", pa.array(np.clip(quota, 0, block_counts)))
