"""Cache token ids so that each distinct word is encoded once per task instead of on every occurrence."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floortally.llm.batches import to_byte_buffer, from_byte_buffer, get_offsets, slices

# Larger slices contain a higher proportion of repeated words.
TEXT_SLICE_BYTES = 4 << 20
CACHE_BYTES = 48 << 20
_NEW_WORD_BYTES = 128 << 10

_BYTES = np.arange(256)
_IS_SPACE_OR_PUNCTUATION = np.isin(_BYTES, list(b" \n.,;:!?"))
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
# UTF-8 lookup tables: the second bytes of À to ÿ except × and ÷, and the first and second-to-last bytes of whitespace.
_ENDS_LATIN_LETTER = ~np.isin(_BYTES, (0x97, 0xB7))
_MAY_START_SPACE = np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3)) | (_BYTES <= 0x20)
_MAY_END_SPACE = np.isin(_BYTES, (0x80, 0x81, 0x9A, 0xA0, 0xC2))


class WordCache:
    """Encodes texts as lists of token ids, calling ``encode`` only on cache misses.

    The cache is cleared when it exceeds ``max_bytes``, which does not affect the results.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._known.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        words, text_offsets = split_into_words(texts)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._known, words]))
        uncached_chunks = slices(
            dict_array.dictionary[len(self._known) :], _NEW_WORD_BYTES
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode(np.asarray(chunk).tolist())
                    for chunk in uncached_chunks
                ),
            ]
        )
        ids = self._ids.take(dict_array.indices[len(self._known) :])
        self._known = dict_array.dictionary
        return build_id_lists(ids.values, get_offsets(ids)[text_offsets])

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def build_id_lists(ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids, pa.int32()))


def pack_ids(id_lists: pa.Array) -> pa.Array:
    """Serialize each list of ids as little-endian unsigned 32-bit integers."""
    offsets = get_offsets(id_lists)
    return from_byte_buffer(
        id_lists.flatten().to_numpy().astype("<u4"), 4 * (offsets - offsets[0])
    )


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Deserialize the output of :func:`pack_ids` into lists of ids."""
    data, offsets = to_byte_buffer(packed)
    return build_id_lists(data.view("<i4").astype(np.int32), offsets // 4)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into that array.

    Splits only at boundaries that pre-tokenizers also use: before a space that follows a visible character, between
    a Latin letter and closing punctuation or a newline, and after a single newline between visible characters.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    delimiter_indices = np.flatnonzero(_IS_SPACE_OR_PUNCTUATION[data[2:-1]]) + 2
    prev2_byte, prev_byte, delimiter, next_byte = (
        data[delimiter_indices + shift] for shift in (-2, -1, 0, 1)
    )
    follows_visible = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_MAY_END_SPACE[prev2_byte]
    )
    follows_letter = (
        _IS_LETTER[prev_byte] | (prev2_byte == 0xC3) & _ENDS_LATIN_LETTER[prev_byte]
    )
    is_boundary[
        delimiter_indices[np.where(delimiter == 0x20, follows_visible, follows_letter)]
    ] = True
    is_boundary[
        delimiter_indices[
            (delimiter == 0x0A) & follows_visible & ~_MAY_START_SPACE[next_byte]
        ]
        + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
