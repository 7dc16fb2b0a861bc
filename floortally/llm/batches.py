"""Process Arrow batches as NumPy arrays, in slices that bound per-task memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Processing a slice uses tens of times its size in memory.
SLICE_SIZE = 1 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def make_arrow_udf(
    func_factory: Callable[[], ArrayFunction],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a string, binary or array column.

    Each task calls ``func_factory`` once and applies the returned function to slices of about ``slice_size``
    bytes or elements. A larger value gets its own slice and is never split.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for values in batches:
            func = func or func_factory()
            yield from map(func, slices(values, slice_size))
        # The Python worker outlives the task and would otherwise hold the task's peak memory while idle.
        func = values = None
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def slices(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of at most ``max_size`` bytes or elements, or one oversized value."""
    return (values[row_range] for row_range in spans(get_offsets(values), max_size))


def spans(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row ranges that each span at most ``max_size`` in ``offsets``, or one oversized row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, end)
        start = end


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string, binary or list value, followed by the end offset of the last."""
    data_type = values.type
    is_large = (
        pa.types.is_large_string(data_type)
        or pa.types.is_large_binary(data_type)
        or pa.types.is_large_list(data_type)
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes and each value's offset within it."""
    offsets = get_offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
