"""BPE encoding and decoding of whole corpora with a compiled token automaton.

Text is split into words by the tokenizer file's normaliser and pre-tokenizer. The automaton encodes the
words, and decoding concatenates its arc labels. Both match the output of the ``tokenizers`` library
without added special tokens, truncation or padding.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from floortally.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    get_offsets,
    slices,
    sanitize_text,
)
from floortally.llm.bpe_automaton import NONE, TokenAutomaton
from floortally.llm.tokenizer_files import BYTE_ALPHABET, make_word_splitter
from floortally.llm.word_cache import (
    TEXT_SLICE_BYTES,
    WordCache,
    build_id_lists,
    pack_ids,
    unpack_ids,
)

_DECODE_BATCH_SIZE = 1 << 18
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class ArcLabels:
    """The output bytes of each arc, indexed by token id, and the separator that joins them."""

    emitted: pa.Array
    separator: bytes

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        offsets = get_offsets(id_lists)
        ids = id_lists.flatten().fill_null(NONE).to_numpy()
        valid_idx = np.flatnonzero((ids >= 0) & (ids < len(self.emitted)))
        offsets = np.searchsorted(valid_idx, offsets - offsets[0]).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.emitted.take(ids[valid_idx])),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class Codec:
    """A compiled tokenizer."""

    automaton: TokenAutomaton
    labels: ArcLabels
    # Symbol id by code point, for characters within a word (row 0) and at the end of a word (row 1).
    symbol_of: np.ndarray
    added_tokens: dict[str, int]
    splitter: str

    @classmethod
    def compile(cls, tokenizer_json: str) -> "Codec":
        """Compile the JSON definition of a plain BPE tokenizer, with or without an end-of-word suffix."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        options = [model.get(name) for name in _UNSUPPORTED_OPTIONS]
        options += [
            token[name]
            for token in config["added_tokens"]
            for name in _UNSUPPORTED_TOKEN_OPTIONS
        ]
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel") or any(options):
            raise ValueError(
                "Only plain BPE with a byte-level decoder or none can be compiled."
            )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"] | added_tokens
        suffix = model.get("end_of_word_suffix") or ""
        tokens = [""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            tokens[token_id] = token
        alphabet = {token[0] for token in model["vocab"] if token[1:] in ("", suffix)}
        symbol_table = np.full((2, max(map(ord, alphabet)) + 2), NONE, np.int32)
        for char in alphabet:
            symbol_table[:, ord(char)] = vocab.get(char, NONE), vocab.get(
                char + suffix, NONE
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        symbols = sorted(
            {*symbol_table[symbol_table != NONE].tolist(), *added_tokens.values()}
        )
        token_bytes = (
            _tokens_to_bytes(tokens)
            if decoder
            else [token.encode() for token in tokens]
        )
        return cls(
            TokenAutomaton.compile(symbols, merges, len(tokens)),
            ArcLabels(pa.array(token_bytes, pa.binary()), b"" if decoder else b" "),
            symbol_table,
            added_tokens,
            json.dumps(
                config
                | {
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                    "added_tokens": [],
                }
            ),
        )

    def encoder(self) -> Callable[[list[str]], pa.Array]:
        """Return a function that encodes texts as lists of token ids. Added tokens map directly to their ids."""
        split_words = make_word_splitter(Tokenizer.from_str(self.splitter))
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        def encode_texts(texts: list[str]) -> pa.Array:
            words, text_offsets, added_token_ids = [], [0], {}
            for text in texts:
                for segment in split_on_added_tokens(text):
                    if segment in self.added_tokens:
                        added_token_ids[len(words)] = self.added_tokens[segment]
                        words.append(segment[0])
                    else:
                        words += split_words(segment)
                text_offsets.append(len(words))
            ids, word_offsets = self.automaton.encode(
                *self._symbols(words, added_token_ids)
            )
            return build_id_lists(ids, word_offsets[text_offsets])

        return encode_texts

    def _symbols(
        self, words: list[str], added_token_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to a flat symbol array and word offsets, dropping out-of-vocabulary characters."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self.symbol_of[0].take(code_points, mode="clip")
        last_char_idx = offsets[1:] - 1
        symbols[last_char_idx] = self.symbol_of[1].take(
            code_points[last_char_idx], mode="clip"
        )
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        valid_idx = np.flatnonzero(symbols != NONE)
        return symbols[valid_idx], np.searchsorted(valid_idx, offsets)


def encode(
    documents: DataFrame, codec: Codec, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each row's full text into an ``ids`` column, without a shuffle.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Null or
    empty text yields no ids. All rows are preserved, including duplicates. An existing ``ids`` column is replaced.
    """

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        cache = WordCache(codec.encoder())
        return (lambda texts: pack_ids(cache(texts))) if packed else cache

    encode_udf = make_arrow_udf(
        make_encoder, "binary" if packed else "array<int>", TEXT_SLICE_BYTES
    )
    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each reference to the column.
    return documents.withColumn(
        "ids", encode_udf.asNondeterministic()(sanitize_text(text_col))
    )


def decode(encoded: DataFrame, codec: Codec, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids (array or packed) into a ``decoded`` column, keeping special tokens.

    Null or empty input yields an empty string, out-of-vocabulary ids are skipped, and an existing
    ``decoded`` column is replaced. If the tokenizer has no decoder, tokens are joined with spaces.
    """
    labels = codec.labels
    if isinstance(encoded.schema[ids_col].dataType, BinaryType):
        decode_fn, ids = lambda packed: labels.decode(unpack_ids(packed)), coalesce(
            ids_col, lit(b"")
        )
    else:
        decode_fn, ids = labels.decode, coalesce(ids_col, array())
    return encoded.withColumn(
        "decoded", make_arrow_udf(lambda: decode_fn, "string", _DECODE_BATCH_SIZE)(ids)
    )


def encode_and_decode(
    documents: DataFrame, codec: Codec, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add the columns of :func:`encode` and :func:`decode` using one Python worker per task instead of two."""

    def make_round_trip() -> Callable[[pa.Array], pa.Array]:
        cache = WordCache(codec.encoder())

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = cache(texts)
            decoded = pa.concat_arrays(
                [
                    codec.labels.decode(chunk)
                    for chunk in slices(ids, _DECODE_BATCH_SIZE)
                ]
            )
            return pa.StructArray.from_arrays(
                [pack_ids(ids) if packed else ids, decoded], ["ids", "decoded"]
            )

        return round_trip

    udf = make_arrow_udf(
        make_round_trip,
        f"ids {'binary' if packed else 'array<int>'}, decoded string",
        TEXT_SLICE_BYTES,
    )
    result = documents.withColumn(
        "ids", udf.asNondeterministic()(sanitize_text(text_col))
    )
    return result.withColumns(
        {name: result["ids"][name] for name in ("ids", "decoded")}
    )


def _tokens_to_bytes(tokens: list[str]) -> list[bytes]:
    byte_map = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
    return [
        (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
