"""Versioned Parquet tables that job reruns and streaming queries can update safely.

Overwriting Parquet in place deletes the old rows before the new ones are committed. Instead, each write
adds a ``version=N`` directory and then commits it with a small log file in ``_versions``. Partial writes
are never visible to readers, and no files are deleted. Concurrent writers are not supported.

Tables that keep growing are partitioned into blocks, which are coarse key ranges. A batch then reads
and compacts only the blocks it touches, regardless of the total table size.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from floortally.folders import Folder

# A block is compacted once it has more live versions than this.
MAX_LIVE_VERSIONS = 32
# Lookups of up to this many keys use a broadcast join. Larger lookups shuffle the stored rows.
MAX_BROADCAST_KEYS = 500_000

BLOCK_COLUMN = "key_block"

_VERSION_COLUMN = "version"
_CLEARED_COLUMN = "key_cleared"
_WHOLE_TABLE_PARTITION = ""

# Maps each block to the versions that contain its rows, oldest first.
PartitionVersions = dict[str, list[int]]


@dataclass(frozen=True)
class _TableSnapshot:
    """Table metadata as of one commit. Snapshots are numbered consecutively from 1."""

    number: int = 0
    version: int = 0
    live: PartitionVersions = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    schema: dict | None = None
    # The last committed micro-batch and the number of the snapshot it produced.
    batch_id: int | None = None
    batch_state: int = 0

    @property
    def written(self) -> PartitionVersions:
        return {
            block: [self.version]
            for block, versions in self.live.items()
            if self.version in versions
        }

    def of(self, blocks: Iterable[str]) -> PartitionVersions:
        return {block: self.live[block] for block in blocks if block in self.live}


class Table:
    """A versioned table at ``path``. Writes upsert, replacing all rows of each incoming ``key``, or append if unkeyed.

    Key columns must be non-null. ``block`` computes a row's block and, for keyed tables, must depend only
    on the key. Pass a ``schema`` to make the table readable before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        block: Column | None = None,
    ):
        self.spark = spark
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.schema = schema
        self._block = (
            None
            if block is None
            else regexp_replace(concat_ws("", lit("b"), block), r"[^\w-]", "_")
        )
        self._data = Folder(spark, path)
        self._log = Folder(spark, f"{path}/_versions")
        self._known = _TableSnapshot()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the key and partitioning from its latest snapshot."""
        snapshot = cls(spark, path)._newest()
        if not snapshot.number:
            raise FileNotFoundError(f"No table has been written to {path}.")
        return cls(spark, path, snapshot.key, snapshot.partition_by)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._newest().number > 0

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        if self.exists():
            return self._current(self._known.live)
        if self.schema is None:
            raise FileNotFoundError(
                f"No table has been written to {self._data.address}."
            )
        return self._no_rows(self.schema)

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add :data:`BLOCK_COLUMN`. Writes assume input with this column is partitioned by it and skip the shuffle."""
        return df.withColumn(BLOCK_COLUMN, self._block)

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], before_batch: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on ``join_keys``. ``df`` must have the table's columns.

        Only the blocks in ``df`` are scanned, so the join keys must determine the block. ``before_batch``
        excludes that batch's own commit, so a retried batch reads the same snapshot as its first attempt.
        """
        batch_snapshot = self._write_of(before_batch)
        snapshot = (
            self._state(batch_snapshot.number - 1) if batch_snapshot else self._newest()
        )
        if not snapshot.live:
            return df.filter(lit(False))
        blocks = [_WHOLE_TABLE_PARTITION]
        keys_df = df.select(*join_keys).distinct()
        if self._block is not None:
            blocks = dict(
                self.with_block(df)
                .select(BLOCK_COLUMN, *join_keys)
                .distinct()
                .groupBy(BLOCK_COLUMN)
                .count()
                .collect()
            )
            if sum(blocks.values()) <= MAX_BROADCAST_KEYS:
                keys_df = broadcast(keys_df)
        return (
            self._current(snapshot.of(blocks))
            .join(keys_df, list(join_keys), "left_semi")
            .select(*df.columns)
        )

    def write(
        self,
        df: DataFrame,
        *,
        clear: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Upsert or append ``df`` and return the written rows, read back from storage.

        Existing rows for the keys in ``clear`` are deleted even if ``df`` has no replacements. Streaming
        queries pass ``batch_id`` so that a batch retried after a restart is not written twice.
        """
        snapshot = self._write_of(batch_id) or self._add_version(
            df, batch_id, clear=clear
        )
        blocks_to_compact = [
            block
            for block, versions in self._known.live.items()
            if len(versions) > MAX_LIVE_VERSIONS
        ]
        if blocks_to_compact:
            self._add_version(
                self._current(self._known.of(blocks_to_compact)),
                None,
                replacing=blocks_to_compact,
            )
        return self._current(snapshot.written)

    def replace_all(self, df: DataFrame, *, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        snapshot = self._write_of(batch_id) or self._add_version(
            df, batch_id, replacing=self._newest().live
        )
        return self._current(snapshot.written)

    def compact(self) -> None:
        """Rewrite the current rows as a single version, so earlier versions are no longer read."""
        self.replace_all(self.read())

    def _add_version(
        self,
        df: DataFrame,
        batch_id: int | None,
        clear: DataFrame | None = None,
        replacing: Iterable[str] = (),
    ) -> _TableSnapshot:
        previous = self._newest()
        schema = df.drop(BLOCK_COLUMN).schema.jsonValue()
        if previous.live and (_WHOLE_TABLE_PARTITION in previous.live) != (
            self._block is None
        ):
            raise ValueError(
                f"{self._data.address} must always be written with the same blocks."
            )
        # Skip version directories left behind by uncommitted writes.
        version = next(
            n
            for n in count(previous.version + 1)
            if not self._data.holds(f"{_VERSION_COLUMN}={n}")
        )
        if previous.live and clear is not None:
            tombstones_df = (
                clear.select(*self.key)
                .distinct()
                .withColumn(_CLEARED_COLUMN, lit(True))
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        live_versions = previous.of(previous.live.keys() - replacing)
        live_versions |= {
            block: [*live_versions.get(block, ()), version]
            for block in self._store(df, version)
        }

        last_batch = (
            (previous.batch_id, previous.batch_state)
            if batch_id is None
            else (batch_id, previous.number + 1)
        )
        snapshot = _TableSnapshot(
            previous.number + 1,
            version,
            live_versions,
            self.key,
            self.partition_by,
            schema,
            *last_batch,
        )
        self._log.create_text(
            _log_file_name(snapshot.number), json.dumps(asdict(snapshot))
        )
        self._known = snapshot
        return snapshot

    def _store(self, df: DataFrame, version: int) -> list[str]:
        """Write the data files for ``version`` and return the blocks written."""
        path = self._address(version, _WHOLE_TABLE_PARTITION)
        if self._block is None:
            df.write.parquet(path, partitionBy=self.partition_by)
            return [_WHOLE_TABLE_PARTITION]
        partitioned_df = (
            df
            if BLOCK_COLUMN in df.columns
            else self.with_block(df).hint("rebalance", BLOCK_COLUMN)
        )
        partitioned_df.write.parquet(
            path, partitionBy=[BLOCK_COLUMN, *self.partition_by]
        )
        return [
            name.split("=")[1]
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{BLOCK_COLUMN}=")
        ]

    def _address(self, version: int, block: str) -> str:
        return f"{self._data.address}/{_VERSION_COLUMN}={version}" + (
            f"/{BLOCK_COLUMN}={block}" if block else ""
        )

    def _state(self, number: int) -> _TableSnapshot:
        if number == self._known.number:
            return self._known
        return (
            _TableSnapshot(**json.loads(self._log.read_text(_log_file_name(number))))
            if number
            else _TableSnapshot()
        )

    def _newest(self) -> _TableSnapshot:
        """Find the latest snapshot by exponential search from the cached one, to avoid listing the commit log."""

        def is_uncommitted(offset: int) -> bool:
            return not self._log.holds(_log_file_name(self._known.number + 1 + offset))

        upper_bound = next(
            2**exponent - 1 for exponent in count() if is_uncommitted(2**exponent - 1)
        )
        self._known = self._state(
            self._known.number
            + bisect_left(range(upper_bound), True, key=is_uncommitted)
        )
        return self._known

    def _write_of(self, batch_id: int | None) -> _TableSnapshot | None:
        """Return this batch's snapshot if it is the last committed batch, the only one a stream can retry."""
        is_retry = batch_id is not None and self._newest().batch_id == batch_id
        return self._state(self._known.batch_state) if is_retry else None

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).filter(lit(False))

    def _current(self, block_versions: PartitionVersions) -> DataFrame:
        table_schema = StructType.fromJson(self._known.schema)
        read_schema = (
            StructType(list(table_schema))
            .add(_CLEARED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )

        def scan(blocks: PartitionVersions, skip: int = 0) -> DataFrame:
            paths = [
                self._address(version, block)
                for block, versions in blocks.items()
                for version in versions[skip:]
            ]
            reader = self.spark.read.schema(read_schema).option(
                "basePath", self._data.address
            )
            return reader.parquet(*paths) if paths else self._no_rows(read_schema)

        blocks_to_merge = {
            block: versions
            for block, versions in block_versions.items()
            if self.key and len(versions) > 1
        }
        df = scan(
            {
                block: versions
                for block, versions in block_versions.items()
                if block not in blocks_to_merge
            }
        )
        if blocks_to_merge:
            # Skip each block's oldest version: it is usually by far the largest and cannot supersede any rows.
            latest_versions_df = (
                scan(blocks_to_merge, skip=1)
                .groupBy(*self.key)
                .agg(F.max(_VERSION_COLUMN).alias("rewritten_in"))
            )
            is_latest = col(_VERSION_COLUMN) >= coalesce("rewritten_in", lit(0))
            df = df.union(
                scan(blocks_to_merge)
                .join(latest_versions_df, self.key, "left")
                .filter(is_latest)
                .select(*df.columns)
            )
        return df.filter(col(_CLEARED_COLUMN).isNull()).select(
            *table_schema.fieldNames()
        )


def write_with_quarantine(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write valid and invalid rows in a single pass and return the valid ones.

    Rows with a non-null ``reason`` go to the ``outcome=quarantined`` partition, the rest to ``outcome=accepted``.
    """
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    written_df = Table(df.sparkSession, path, [key], ["outcome"]).write(
        df.withColumn("outcome", outcome)
    )
    return written_df.filter(col("outcome") == "accepted").drop("outcome", "reason")


def _log_file_name(snapshot_number: int) -> str:
    return f"{snapshot_number:010d}.json"
