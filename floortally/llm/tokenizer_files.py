"""Load Hugging Face ``tokenizers`` files and encode text word by word."""

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from floortally.llm.word_cache import split_into_words, build_id_lists

# In a byte-level vocabulary, visible bytes map to themselves and the rest to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_PROBE_TEXT = "It's  a test, of 12 words . . .\n and é; or!\nnot: (é) more?\n\n ) \t "
# Latin letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ɏ]+"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON from ``directory`` (default ``$TOKENIZER_DIR``). Executors don't need the file.

    Words are encoded independently, so a tokenizer whose tokens can span word boundaries is rejected.
    """
    tokenizer_json = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_words = split_into_words(
        pa.array([f"(({token.content})" for token in added_tokens], pa.string())
    )[0]
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    if (
        tokenizer.pre_tokenizer
        and len(added_words) == len(added_tokens)
        and not is_context_sensitive
    ):
        split = make_word_splitter(tokenizer)
        words = split_into_words(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if split(_PROBE_TEXT) == [
            pre_token for word in words for pre_token in split(word)
        ]:
            return tokenizer_json
    raise ValueError(
        f"{name} must start a new token at the space or the punctuation that follows a word."
    )


def make_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes and pre-tokenizes text into the words ``tokenizer`` applies merges to."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in split(normalize(text))]


class LibraryEncoder:
    """Encodes words with the ``tokenizers`` library, without adding special tokens, truncating or padding.

    The library spends most of its time per word tracking offsets. For plain words with a byte-level
    tokenizer, the model is called directly, which gives the same ids three times as fast.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(tokenizer_json)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        is_byte_level = (
            not config["normalizer"]
            and byte_level_config.items() <= config["pre_tokenizer"].items()
        )
        added_tokens_bracketed = all(
            re.search(r"[<\[]", token["content"]) for token in config["added_tokens"]
        )
        self._plain_word = re.compile(
            _PLAIN_WORD_PATTERN if is_byte_level and added_tokens_bracketed else "(?!)"
        )

    def __call__(self, words: list[str]) -> pa.Array:
        is_plain = self._plain_word.fullmatch
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            if is_plain(word):
                ids += [
                    token.id
                    for token in tokenize(
                        charmap_decode(word.encode(), "strict", BYTE_ALPHABET)[0]
                    )
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return build_id_lists(np.array(ids, np.int32), np.array(offsets))
