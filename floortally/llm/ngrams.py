"""Extract hashed binary n-gram features from batches of text for the classifiers."""

import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floortally.llm.batches import lengths_to_offsets, get_offsets

_SPACE, _LETTER, _SYMBOL = range(3)
_HASH_BASE = 0x01000193
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Word shapes treat all words with at least this many characters as long.
_LONG_WORD_LENGTH = 5

# Parallel arrays with the row index and 64-bit hash of each feature occurrence.
Occurrences = tuple[np.ndarray, np.ndarray]


def _classify_char(char: str) -> int:
    return (
        _SPACE
        if char.isspace()
        else _LETTER if unicodedata.category(char)[0] in "LMN" else _SYMBOL
    )


# Character classes for the Basic Multilingual Plane. Higher code points (mostly emoji) clip to the last entry, a symbol.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


@dataclass(frozen=True)
class Indicators:
    """A sparse binary matrix in CSR format: row ``i`` has ones at ``features[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls,
        n_rows: int,
        occurrences: Iterable[Occurrences],
        bits: int,
        repeats: bool = False,
    ) -> "Indicators":
        """Build the matrix, indexing each feature by the top ``bits`` of its hash and deduplicating within rows.

        With ``repeats``, an extra bit encodes repeated occurrence in a row as a separate feature.
        """
        keys = np.concatenate(
            [
                (rows << bits) | (hashes >> (64 - bits)).view(np.int64)
                for rows, hashes in occurrences
            ]
        )
        keys.sort()
        if repeats:
            keys, bits = 2 * keys + (np.diff(keys, prepend=-1) == 0), bits + 1
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return cls(
            np.searchsorted(keys, np.arange(n_rows + 1) << bits),
            (keys & ((1 << bits) - 1)).astype(np.int32),
        )

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> "Indicators":
        """Build the matrix from one array of feature indices per row."""
        return cls(
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64)),
            np.concatenate([np.zeros(0, np.int32), *rows]),
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Indicators":
        """Build the matrix from an Arrow list array; the inverse of :meth:`to_arrow`."""
        offsets = get_offsets(list_array)
        return cls(offsets - offsets[0], list_array.flatten().to_numpy())

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one list of feature indices per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.features)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def within(self, vocabulary: np.ndarray) -> "Indicators":
        """Drop out-of-vocabulary features and reindex the rest by their position in ``vocabulary``."""
        vocab_indices = pc.index_in(self.features, pa.array(vocabulary, pa.int32()))
        matched_positions = np.flatnonzero(vocab_indices.is_valid())
        return Indicators(
            np.searchsorted(matched_positions, self.offsets),
            vocab_indices.drop_null().to_numpy(),
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per nonzero entry."""
        sums = np.zeros(len(self))
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(
            values, self.offsets[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``: the sum of feature weights for each row."""
        return self.row_sums(weights[self.features])

    def transposed_times(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Compute ``X.T @ values``: the sum of row values for each feature."""
        return np.bincount(
            self.features, np.repeat(values, np.diff(self.offsets)), n_features
        )


class Tokens:
    """Tokenizes non-null texts into words (runs of letters and digits) and runs of other non-whitespace characters."""

    def __init__(self, texts: pa.Array):
        code_points = _to_code_points(texts)
        lowercased = _to_code_points(pc.utf8_lower(texts))
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.uint8(_SPACE)))
        token_runs = np.flatnonzero(char_classes[boundaries] != _SPACE)
        self._starts = boundaries[token_runs]
        self._ends = boundaries[token_runs + 1]
        self._words = np.flatnonzero(char_classes[self._starts] == _LETTER)
        self._is_capital = code_points != lowercased
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self._rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._starts, text_offsets))
        )

        # The polynomial hash of any substring comes from the difference of two of these prefix sums.
        self._sums = np.zeros(len(code_points) + 1, np.uint32)
        np.cumsum(
            lowercased * _powers(_HASH_BASE, len(code_points)), out=self._sums[1:]
        )
        self._scales = _powers(pow(_HASH_BASE, -1, 1 << 32), len(code_points))[
            self._starts
        ]
        self.spellings = self._hashes(slice(None), self._ends)

    def shapes(self) -> np.ndarray:
        """Return a language-independent shape feature for each token.

        A word's shape encodes whether it is long, capitalised or uppercase, and whether it repeats the
        previous word. Symbol tokens use their own hash as their shape.
        """
        words = self._words
        first = self._starts[words]
        last = self._ends[words] - 1
        is_same_row = np.diff(self._rows[words], prepend=-1) == 0
        is_repeat = is_same_row & (
            np.diff(self.spellings[words], prepend=np.uint64(0)) == 0
        )
        flags = (
            last - first + 1 >= _LONG_WORD_LENGTH,
            self._is_capital[first],
            self._is_capital[last],
            is_repeat,
        )
        shapes = self.spellings.copy()
        shapes[words] = sum(flag << bit for bit, flag in enumerate(flags))
        return shapes

    def ngrams(self, values: np.ndarray, n: int) -> Occurrences:
        """Hash the n-grams within each text, given per-token ``spellings`` (case-insensitive) or shapes."""
        count = max(len(values) - n + 1, 0)
        hashes = np.full(count, n, np.uint64)
        for offset in range(n):
            hashes = (
                hashes ^ (hashes >> 29) ^ (values[offset : offset + count] << 8)
            ) * _HASH_MULTIPLIER
        is_same_row = self._rows[:count] == self._rows[n - 1 :]
        return self._rows[:count][is_same_row], hashes[is_same_row]

    def stems(self, length: int) -> Occurrences:
        """Hash each word's first ``length`` characters so that inflected forms match. Shorter words are skipped."""
        words = self._words[(self._ends - self._starts)[self._words] >= length]
        return (
            self._rows[words],
            (self._hashes(words, self._starts[words] + length) << 8) * _HASH_MULTIPLIER,
        )

    def _hashes(self, token_idx: np.ndarray | slice, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[self._starts[token_idx]])
            * self._scales[token_idx]
        ).astype(np.uint64)


def _to_code_points(texts: pa.Array) -> np.ndarray:
    """Concatenate the texts into one array of code points, with a newline after each text."""
    return np.frombuffer(
        "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint32), dtype=np.uint32)
