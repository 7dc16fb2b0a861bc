"""Compare the nodes that share a cell of a hash index, without materializing the candidate pairs.

An index has the columns ``cell``, ``node`` and ``is_listed``: a node is indexed (listed) in its own cell
and probes neighbouring ones. Every row of a cell is compared with the cell's indexed nodes inside a task,
which outputs only a spanning forest of the links it found.

An oversized cell is never loaded by a single task. It is first salted into slices, which is enough to
connect a large cluster of near-duplicates. The remaining pairs, those not both in the cell's largest
component, are then compared in tiles. No link is lost, and a large cluster takes linear work.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from floortally.operators.components import connected_components, merge_components
from floortally.workspace import staged

_PAIR_BATCH_SIZE = 1 << 20

# Takes two arrays of row indices and returns a boolean matrix marking the linked pairs.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ComparisonSpec:
    """Comparison settings: ``test`` builds a link predicate from a batch with ``node`` and any ``details`` columns.

    A task holds about ``group_rows`` rows of a cell at once, or twice as many for a tile.
    """

    test: Callable[[pa.RecordBatch], LinkPredicate]
    group_rows: int
    details: DataFrame | None = None


def find_linked_components(index: DataFrame, spec: ComparisonSpec) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one link."""
    slice_counts = index.groupBy("cell").agg(
        ceil(count("*") / spec.group_rows).alias("slices")
    )
    oversized_cells = staged(slice_counts.filter(col("slices") > 1))
    salted = index.join(oversized_cells, "cell", "left").select(
        xxhash64("cell", _salt("slices")).alias("group"),
        "node",
        lit(True).alias("asks"),
        "is_listed",
    )
    if spec.details is not None:
        salted = _drop_trivial_groups(salted)
    components = staged(connected_components(_build_spanning_forest(salted, spec)))
    if oversized_cells.isEmpty():
        return components

    rows = staged(
        _join_component(
            index.join(oversized_cells, "cell", "left_semi"),
            "node",
            components,
            "component",
        )
    )
    largest = rows.groupBy("cell", "component").count().groupBy("cell")
    largest = staged(
        largest.agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    rows = staged(
        rows.join(largest, "cell").withColumn(
            "is_settled", col("component") == col("largest")
        )
    )
    links = _build_spanning_forest(_build_tiles(rows, spec.group_rows), spec)
    for endpoint in "ab":
        links = _join_component(links, endpoint, components, endpoint)
    links = staged(links.filter(col("a") != col("b")).distinct())
    if links.isEmpty():
        return components
    merged = staged(connected_components(links))
    newly_linked = merged.join(components, "node", "left_anti")
    return staged(
        newly_linked.unionByName(
            _join_component(components, "component", merged, "component")
        )
    )


def sum_linked_weights(members: DataFrame, spec: ComparisonSpec) -> DataFrame:
    """Compute each ``node``'s ``linked_weight``: the total ``weight`` of the matching nodes in its cell.

    Weights come from ``spec.details``. Pairs where both nodes are marked ``is_settled`` are excluded.
    """

    def sum_weights(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = batch["weight"].to_numpy()
        sums = np.zeros(batch.num_rows, np.int64)
        for queries, candidates, is_linked in _compare_groups(
            batch, make_predicate(batch)
        ):
            sums[queries] += is_linked @ weights[candidates]
        return pa.record_batch({"node": batch["node"], "weight": sums}).filter(sums > 0)

    make_predicate = spec.test
    tiles = _build_tiles(members.withColumn("is_listed", lit(True)), spec.group_rows)
    partial_sums = _apply_by_group(
        tiles, spec.details, sum_weights, "node long, weight long"
    )
    return partial_sums.groupBy("node").agg(F.sum("weight").alias("linked_weight"))


def _salt(n_slices: Column | str) -> Column:
    return pmod(xxhash64("node", "cell"), n_slices)


def _join_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Look up each node's component. The table is staged, so Spark broadcasts it if small or splits skewed keys."""
    joined = df.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn(output_col, coalesce("found", node_col)).drop("found")


def _drop_trivial_groups(groups: DataFrame) -> DataFrame:
    """Drop groups with no pairs to compare, to avoid joining their details."""
    window = Window.partitionBy("group")
    has_pair = (count("*").over(window) > 1) & F.max("is_listed").over(window)
    return groups.withColumn("has_pair", has_pair).filter("has_pair").drop("has_pair")


def _build_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Build groups that pair each row with each indexed row of its cell exactly once, unless both are settled.

    Part 0 of a cell pairs its unsettled rows with all indexed rows, and part 1 pairs its settled rows with
    the unsettled indexed rows. Both sides of a part are salted into slices, and a tile is one slice of each.
    """

    def make_role(part: Column, is_query: bool) -> Column:
        return struct(part.alias("part"), lit(is_query).alias("asks"))

    is_listed = col("is_listed")
    is_settled = col("is_settled")
    is_query = col("asks")
    roles = array(
        make_role(is_settled.cast("int"), True),
        when(is_listed, make_role(lit(0), False)),
        when(is_listed & ~is_settled, make_role(lit(1), False)),
    )
    sides = df.select("cell", "node", inline(array_compact(roles)))
    grid_sizes = sides.groupBy("cell", "part").agg(
        ceil(count_if(is_query) / tile_rows).alias("down"),
        ceil(count_if(~is_query) / tile_rows).alias("across"),
    )
    n_slices = expr("if(asks, down, across)")
    n_replicas = expr("if(asks, across, down)")
    tile_key = xxhash64(
        "cell", "part", expr("if(asks, own, other)"), expr("if(asks, other, own)")
    )
    return (
        sides.join(
            staged(grid_sizes.filter(least("down", "across") > 0)), ["cell", "part"]
        )
        .select(
            "*",
            _salt(n_slices).alias("own"),
            explode(sequence(lit(0), n_replicas - 1)).alias("other"),
        )
        .select(
            tile_key.alias("group"), "node", is_query, (~is_query).alias("is_listed")
        )
    )


def _build_spanning_forest(groups: DataFrame, spec: ComparisonSpec) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connectivity of all linked pairs, using fewer edges than rows."""

    def build_forest(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, node_idx = np.unique(batch["node"], return_inverse=True)
        roots = np.arange(len(nodes))
        edge_buffer = [np.zeros((2, 0), np.int64)]
        n_buffered = 0
        for queries, candidates, is_linked in _compare_groups(
            batch, make_predicate(batch)
        ):
            a, b = is_linked.nonzero()
            if len(a):
                edge_buffer.append(node_idx[[queries[a], candidates[b]]])
                n_buffered += len(a)
            if n_buffered >= _PAIR_BATCH_SIZE:
                roots = merge_components(roots, *np.hstack(edge_buffer))
                edge_buffer = edge_buffer[:1]
                n_buffered = 0
        roots = nodes[merge_components(roots, *np.hstack(edge_buffer))]
        return pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)

    make_predicate = spec.test
    return _apply_by_group(groups, spec.details, build_forest, "a long, b long")


def _apply_by_group(
    groups: DataFrame,
    details: DataFrame | None,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches that are sorted by group and contain only complete groups."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = np.searchsorted(
                batch["group"], batch["group"][-1].as_py()
            )
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)

    df = groups if details is None else groups.join(details, "node")
    return (
        df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )


def _compare_groups(
    batch: pa.RecordBatch, predicate: LinkPredicate
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of query rows with their group's indexed rows and the boolean matrix of links between them."""
    starts = np.unique(batch["group"], return_index=True)[1]
    bounds = np.column_stack([starts, np.append(starts[1:], batch.num_rows)])
    query_rows = np.flatnonzero(batch["asks"])
    indexed_rows = np.flatnonzero(batch["is_listed"])
    spans = np.hstack(
        [np.searchsorted(query_rows, bounds), np.searchsorted(indexed_rows, bounds)]
    )
    has_pair = (bounds[:, 1] - bounds[:, 0] > 1) & (spans[:, 3] > spans[:, 2])
    for query_start, query_end, indexed_start, indexed_end in spans[has_pair].tolist():
        candidates = indexed_rows[indexed_start:indexed_end]
        chunk_size = max(_PAIR_BATCH_SIZE // len(candidates), 1)
        for start in range(query_start, query_end, chunk_size):
            queries = query_rows[start : min(start + chunk_size, query_end)]
            yield queries, candidates, predicate(queries, candidates)
