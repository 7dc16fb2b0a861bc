"""Read and write token ids as checksummed binary records, with a separate offset index for random access.

A directory contains the shards (``tokens-00000.records`` and so on) and the Parquet table ``index``.
Together the shards hold one record per document, in ascending ``doc_id`` order. Each payload is a
two-byte header giving the id width (2 or 4 bytes), followed by the ids, all little-endian.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from floortally.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    get_offsets,
    spans,
    sanitize_text,
)
from floortally.llm.framing import RecordFramer
from floortally.llm.tokenizer_files import LibraryEncoder
from floortally.llm.word_cache import (
    TEXT_SLICE_BYTES,
    WordCache,
    build_id_lists,
    pack_ids,
)
from floortally.sinks.store import FileStore, resolve_base_uri
from floortally.workspace import staged

_INDEX_SCHEMA = "doc_id long, shard int, offset long, record_bytes long, start_in_shard long, n_tokens long"
_READ_CHUNK_BYTES = 4 << 20
_MAX_OPEN_SHARDS = 64


def write_records(
    documents: DataFrame,
    tokenizer_json: str,
    path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the records and index to ``path``.

    Null or empty text produces a record containing only ``end_id``. Every row gets a record: null ids
    sort first, and ties on id are broken by text hash. Other columns are ignored. If ``shards`` is omitted,
    Spark chooses the shard count. A retried task overwrites its shard, and writing to an existing dataset fails.
    """
    base_uri = resolve_base_uri(documents.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            with FileStore(base_uri).create(shard_file_name(shard)) as file:
                yield from _write_shard(
                    shard_batches, LibraryEncoder(tokenizer_json), end_id, file
                )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    partitioned_df = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    sharded_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    sharded_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str, seed: int | None = None) -> DataFrame:
    """Return each record's ``doc_id``, ``shard``, ``offset``, ``record_bytes``, ``n_tokens`` and ``start``.

    ``start`` is the global token offset, the number of ids in all preceding records. Rows are partitioned
    and sorted for sequential reads by shard or, given a ``seed``, in a reproducible random order.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    # This unpartitioned window only processes one row per shard.
    shard_start = F.sum(F.sum("n_tokens")).over(Window.orderBy("shard")) - F.sum(
        "n_tokens"
    )
    index = index.join(
        staged(index.groupBy("shard").agg(shard_start.alias("start"))), "shard"
    )
    index = index.withColumn("start", col("start") + col("start_in_shard")).drop(
        "start_in_shard"
    )
    # The index is far smaller than the records, so set the partition count to stop Spark coalescing by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["start"] if seed is None else [xxhash64(lit(seed), "start"), "start"]
    return index.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def read_records(index: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Add an ``ids`` column to any subset of the index, preserving row order. A corrupt record fails the job.

    The ids are returned as an array or, if ``packed``, as binary little-endian unsigned 32-bit integers.
    """
    base_uri = resolve_base_uri(index.sparkSession, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = FileStore(base_uri)
        framer = RecordFramer()
        open_shard = lru_cache(_MAX_OPEN_SHARDS)(
            lambda shard: store.open(shard_file_name(shard))
        )
        for batch in batches:
            for row_slice in spans(
                lengths_to_offsets(batch["record_bytes"]), _READ_CHUNK_BYTES
            ):
                ids = _read_token_ids(batch[row_slice], open_shard, framer)
                yield batch[row_slice].append_column(
                    "ids", pack_ids(ids) if packed else ids
                )

    index = index.drop("ids")
    schema = index.withColumn(
        "ids", lit(None).cast("binary" if packed else "array<int>")
    ).schema
    return index.mapInArrow(read_partition, schema)


def shard_file_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"tokens-{shard:05d}.records"


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: LibraryEncoder,
    end_id: int,
    file: pa.NativeFile,
) -> Iterator[pa.RecordBatch]:
    """Write one shard's records and yield their index rows."""
    encode = WordCache(encoder)
    framer = RecordFramer()
    width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    bytes_written = tokens_written = 0
    for batch in batches:
        for row_slice in spans(get_offsets(batch["text"]), TEXT_SLICE_BYTES):
            chunk = batch[row_slice]
            id_lists = encode(chunk["text"])
            ids = np.insert(
                id_lists.flatten().to_numpy().astype(f"<u{width}"),
                get_offsets(id_lists)[1:],
                end_id,
            )
            starts = get_offsets(id_lists) + np.arange(len(id_lists) + 1)
            payloads = pc.binary_join_element_wise(
                width.to_bytes(2, "little"), from_byte_buffer(ids, width * starts), b""
            )
            records, offsets = to_byte_buffer(framer.framed(payloads))
            file.write(records)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": bytes_written + offsets[:-1],
                    "record_bytes": np.diff(offsets),
                    "start_in_shard": tokens_written + starts[:-1],
                    "n_tokens": np.diff(starts),
                }
            )
            bytes_written = bytes_written + len(records)
            tokens_written = tokens_written + len(ids)


def _read_token_ids(
    index: pa.RecordBatch,
    open_shard: Callable[[int], pa.NativeFile],
    framer: RecordFramer,
) -> pa.Array:
    """Read the token ids for the given index rows, fetching contiguous records in a shard with one read."""
    shards, offsets, sizes = (
        index[name].to_numpy() for name in ("shard", "offset", "record_bytes")
    )
    bounds = lengths_to_offsets(sizes)
    run_starts = (
        np.flatnonzero((np.diff(shards) != 0) | (np.diff(offsets) != sizes[:-1])) + 1
    )
    data = np.zeros(bounds[-1], np.uint8)
    for start, end in pairwise([0, *run_starts, len(shards)]):
        chunk = open_shard(shards[start]).read_at(
            bounds[end] - bounds[start], offsets[start]
        )
        data[bounds[start] : bounds[start] + len(chunk)] = np.frombuffer(
            chunk, np.uint8
        )
    payloads, is_valid = framer.payloads(from_byte_buffer(data, bounds))
    if not is_valid.all():
        corrupt_row = is_valid.argmin()
        raise ValueError(
            f"The record at offset {offsets[corrupt_row]} of {shard_file_name(shards[corrupt_row])} is damaged."
        )
    width = payloads[0].as_py()[0]
    ids, starts = to_byte_buffer(pc.binary_replace_slice(payloads, 0, 2, b""))
    return build_id_lists(ids.view(f"<u{width}").astype(np.int32), starts // width)
