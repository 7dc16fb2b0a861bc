"""Pairwise member aggregates over all roll calls, computed as a block matrix product.

A self-join of the ballots would emit about 94,000 pairs for every House roll call. Instead, each task
pivots its blocks of roll calls into matrices and computes their Gram matrices, and the partial sums are
combined by tree aggregation. A product has one cell per pair of members of one chamber and congress,
so its size depends on the number of seats and not on the number of roll calls.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, length, spark_partition_id, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floortally.operators.partitions import partitioned_by

# Roll calls whose ids differ only in their last three digits form a block of at most 1,000.
BLOCK_DIGITS = 3
# Maximum number of partial sums per group in the final merge.
MERGE_FAN_IN = 512

ColumnData = dict[str, Sequence | np.ndarray | pa.Array]


def with_sign(votes: DataFrame) -> DataFrame:
    """Add the ``sign`` of each stance: 1 for yes, -1 for no, otherwise 0."""
    stance = col("stance")
    return votes.withColumn(
        "sign", when(stance == "yes", 1).when(stance == "no", -1).otherwise(0)
    )


@dataclass(frozen=True)
class VoteBlock:
    """The rows of one block, indexed as a matrix of sorted ``roll_calls`` by sorted ``members``."""

    roll_calls: np.ndarray
    members: np.ndarray
    cells: tuple[np.ndarray, np.ndarray]
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> "VoteBlock":
        """Build a block from rows that are unique on ``roll_call_id`` and ``member_id``."""
        labels, indices = [], []
        for axis in (rows["roll_call_id"], rows["member_id"]):
            distinct = axis.unique().sort()
            labels.append(distinct.to_numpy(zero_copy_only=False))
            indices.append(pc.index_in(axis, distinct).to_numpy())
        return cls(*labels, tuple(indices), rows)

    def matrix(self, column: str = "sign") -> np.ndarray:
        """Return ``column`` as a dense matrix, with 0 where a roll call doesn't list a member."""
        values = np.zeros((len(self.roll_calls), len(self.members)))
        values[self.cells] = self.rows[column].to_numpy()
        return values

    def places(self, members: pa.ChunkedArray) -> np.ndarray:
        """Return the matrix column index of each of ``members``, or -1 if the member is not in the block."""
        return (
            pc.index_in(members, pa.array(self.members, members.type))
            .fill_null(-1)
            .to_numpy()
        )


def _centre_rows(signs: np.ndarray) -> np.ndarray:
    voted = np.abs(signs)
    return signs - voted * signs.sum(axis=1, keepdims=True) / np.maximum(
        voted.sum(axis=1, keepdims=True), 1
    )


# Transform applied to the sign matrix for each kind of product. For two members, "shared" counts the roll calls on
# which both voted yes or no, "net" is agreements minus disagreements, and "centred" subtracts each roll call's mean.
_FACTOR_TRANSFORMS = {"shared": np.abs, "net": np.asarray, "centred": _centre_rows}


@dataclass(frozen=True)
class Products:
    """Aggregates for one group: sorted ``members``, their ``votes_cast`` and a Gram matrix of each kind."""

    members: np.ndarray
    votes_cast: np.ndarray
    matrices: dict[str, np.ndarray]

    def __add__(self, other: "Products") -> "Products":
        if np.array_equal(self.members, other.members):
            matrices = {
                kind: matrix + other.matrices[kind]
                for kind, matrix in self.matrices.items()
            }
            return Products(self.members, self.votes_cast + other.votes_cast, matrices)
        members = np.union1d(self.members, other.members)
        votes_cast = np.zeros(len(members), np.int64)
        matrices = {
            kind: np.zeros((len(members), len(members))) for kind in self.matrices
        }
        for operand in (self, other):
            indices = np.searchsorted(members, operand.members)
            votes_cast[indices] += operand.votes_cast
            for kind, matrix in matrices.items():
                matrix[np.ix_(indices, indices)] += operand.matrices[kind]
        return Products(members, votes_cast, matrices)

    def as_row(self) -> ColumnData:
        """Serialize the aggregates to a single row for the shuffle."""
        matrices = {kind: [matrix.tobytes()] for kind, matrix in self.matrices.items()}
        return {"members": [self.members], "votes_cast": [self.votes_cast], **matrices}

    @classmethod
    def sum_of(
        cls, batches: Iterable[pa.RecordBatch], kinds: Sequence[str]
    ) -> "Products":
        """Sum rows serialized by :meth:`as_row`, keeping one batch in memory at a time."""
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                size = len(row["members"])
                matrices = {
                    kind: np.frombuffer(row[kind]).reshape(size, size) for kind in kinds
                }
                partial_sum = cls(
                    np.array(row["members"], object),
                    np.array(row["votes_cast"]),
                    matrices,
                )
                total = partial_sum if total is None else total + partial_sum
        return total


def reduce_products(
    signs: DataFrame,
    keys: Sequence[str],
    kinds: Sequence[str],
    finalize: Callable[[Products], ColumnData],
    schema: str,
) -> DataFrame:
    """Sum the matrix products grouped by ``keys`` and convert each total to rows of ``schema`` with ``finalize``.

    ``signs`` has one row per ``roll_call_id`` and ``member_id``. Only members with a nonzero ``sign`` appear.
    """

    def compute_products(rows: pa.Table) -> Products:
        block = VoteBlock.of(rows)
        matrix = block.matrix()
        factors = {kind: _FACTOR_TRANSFORMS[kind](matrix) for kind in kinds}
        matrices = {kind: factor.T @ factor for kind, factor in factors.items()}
        return Products(block.members, np.count_nonzero(matrix, axis=0), matrices)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(
            _group_sorted_batches(batches, [*keys, "block"]),
            lambda block: block[0][:-1],
        ):
            yield _build_record_batch(
                key,
                reduce(add, (compute_products(rows) for _, rows in group)).as_row(),
                arrow_schema,
            )

    sums_ddl = ", ".join(
        [
            "members array<string>",
            "votes_cast array<long>",
            *(f"{kind} binary" for kind in kinds),
        ]
    )
    blocks = signs.where(col("sign") != 0).select(
        *keys, _block(), "roll_call_id", "member_id", "sign"
    )
    sums_schema = _schema_with_keys(signs, keys, sums_ddl)
    arrow_schema = to_arrow_schema(sums_schema)
    task_sums = (
        partitioned_by(blocks, *keys, "block")
        .sortWithinPartitions(*keys, "block")
        .mapInArrow(aggregate_partition, sums_schema)
        .withColumn("block", spark_partition_id() % MERGE_FAN_IN)
    )
    partial_sums = _per_group(
        task_sums,
        [*keys, "block"],
        lambda rows: Products.sum_of(rows, kinds).as_row(),
        sums_ddl,
    )
    return _per_group(
        partial_sums, keys, lambda rows: finalize(Products.sum_of(rows, kinds)), schema
    )


def apply_to_blocks(
    signs: DataFrame,
    model: DataFrame,
    keys: Sequence[str],
    func: Callable[[VoteBlock, pa.Table], ColumnData],
    schema: str,
) -> DataFrame:
    """Call ``func`` on every block of roll calls together with the ``model`` rows that match it on ``keys``.

    The model is joined to the blocks, so it is neither collected to the driver nor explicitly broadcast.
    """
    blocks = signs.select("*", _block())
    block_models = blocks.select(*keys, "block").distinct().join(model, list(keys))
    output_schema = _schema_with_keys(signs, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_block(key: tuple, rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _build_record_batch(
                    key[:-1], func(VoteBlock.of(rows), model_rows), arrow_schema
                )
            ]
        )

    # Both sides derive from ``signs``; rename the keys to avoid ambiguous column references.
    block_models = block_models.withColumnsRenamed(
        {name: f"model_{name}" for name in (*keys, "block")}
    )
    grouped_models = block_models.groupBy(
        *(f"model_{name}" for name in (*keys, "block"))
    )
    return (
        blocks.groupBy(*keys, "block")
        .cogroup(grouped_models)
        .applyInArrow(process_block, output_schema)
    )


def count_pairwise_agreement(
    signs: DataFrame, keys: Sequence[str] = ("congress",)
) -> DataFrame:
    """Count ``shared_votes`` and ``agreed_votes`` for each ``member_a`` < ``member_b`` with a shared yes/no vote."""

    def extract_pairs(products: Products) -> ColumnData:
        shared = products.matrices["shared"]
        net = products.matrices["net"]
        a, b = np.nonzero(np.triu(shared, 1))
        members = pa.array(products.members)
        return {
            "member_a": members.take(a),
            "member_b": members.take(b),
            "shared_votes": shared[a, b].astype(np.int64),
            "agreed_votes": (shared[a, b] + net[a, b]).astype(np.int64) // 2,
        }

    schema = "member_a string, member_b string, shared_votes long, agreed_votes long"
    return reduce_products(signs, keys, ["shared", "net"], extract_pairs, schema)


def _block() -> Column:
    return xxhash64(left("roll_call_id", length("roll_call_id") - BLOCK_DIGITS)).alias(
        "block"
    )


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each key with its rows. The batches must be sorted by ``keys``."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield tuple(batch[key][start] for key in keys), batch.slice(
                    start, end - start
                )

    for key, group in groupby(iter_chunks(), itemgetter(0)):
        yield key, pa.Table.from_batches([chunk for _, chunk in group])


def _schema_with_keys(rows: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()


def _build_record_batch(
    key: tuple, columns: ColumnData, schema: pa.Schema
) -> pa.RecordBatch:
    values = [
        pa.array(columns[field.name], field.type) for field in list(schema)[len(key) :]
    ]
    return pa.record_batch(
        [*(pa.repeat(key_value, len(values[0])) for key_value in key), *values],
        schema=schema,
    )


def _per_group(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterable[pa.RecordBatch]], ColumnData],
    schema: str,
) -> DataFrame:
    output_schema = _schema_with_keys(rows, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_record_batch(key, func(batches), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, output_schema)
