"""Test the token automaton against naive BPE, and the codec against the tokenizers library."""

import json
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from floortally.llm import bpe, queries
from floortally.llm.batches import lengths_to_offsets
from floortally.llm.bpe_automaton import NONE, START_STATE, TokenAutomaton
from floortally.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, Corpus
from floortally.llm.tokenizer_files import LibraryEncoder, read_tokenizer
from floortally.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_edge_case_texts, table
from tests.support import get_sample_folder, to_sorted_tuples


def apply_merges_in_order(word, merges):
    word = list(word)
    for left, right, merged in merges:
        for i in range(len(word)):
            if word[i : i + 2] == [left, right]:
                word[i : i + 2] = [merged]
    return word


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_naive_bpe(seed):
    rng = Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            range(len(vocab)), [3.0 ** -len(symbols) for symbols in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile([0, 1], merges, len(vocab))

    words = [word for length in range(10) for word in product((0, 1), repeat=length)]
    symbols = np.array([symbol for word in words for symbol in word])
    ids, offsets = automaton.encode(symbols, lengths_to_offsets(list(map(len, words))))
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == [
        apply_merges_in_order(word, merges) for word in words
    ]

    for first, second in product(range(len(vocab)), repeat=2):
        state = automaton.step(np.array([START_STATE]), np.array([first]))
        is_accepted = (
            state[0] != NONE and automaton.step(state, np.array([second]))[0] != NONE
        )
        assert is_accepted == (
            apply_merges_in_order(vocab[first] + vocab[second], merges)
            == [first, second]
        )


def test_rejects_merge_with_forward_reference():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton.compile([0], [(1, 0, 2), (0, 0, 1)], 3)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def definition(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def codec(definition):
    return bpe.Codec.compile(definition)


def test_codec_matches_library_on_edge_case_texts(spark, definition, codec):
    tokenizer = Tokenizer.from_str(definition)
    texts = EDGE_CASE_TEXTS + random_edge_case_texts(0, 3000)
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    ids = reference_token_ids(tokenizer, [text for _, text in rows])
    expected = zip(
        (doc_id for doc_id, _ in rows),
        ids,
        tokenizer.decode_batch(ids, skip_special_tokens=False),
    )
    input_df = documents(spark, rows)
    columns = ("doc_id", "ids", "decoded")
    two_step_df = bpe.decode(bpe.encode(input_df, codec), codec)
    assert (
        to_sorted_tuples(two_step_df, *columns)
        == to_sorted_tuples(bpe.encode_and_decode(input_df, codec), *columns)
        == to_sorted_tuples(expected)
    )


def test_encodes_very_long_word(definition, codec):
    word = "".join(Random(0).choices("acgté", k=200_000))
    assert codec.encoder()([word]).to_pylist() == reference_token_ids(
        Tokenizer.from_str(definition), [word]
    )


def test_decode_handles_invalid_ids_and_empty_input(spark, definition, codec):
    input_df = table(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, []), (2, [64, None, -3, 10**6, 127])],
    )
    expected_text = Tokenizer.from_str(definition).decode([64, 127])
    assert to_sorted_tuples(bpe.decode(input_df, codec), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, expected_text),
    ]
    assert (
        to_sorted_tuples(
            bpe.decode(bpe.encode(documents(spark, []), codec, packed=True), codec)
        )
        == []
    )


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_word_cache_matches_library_regardless_of_cache_size(definition, max_bytes):
    cache = WordCache(LibraryEncoder(definition), max_bytes)
    texts = random_edge_case_texts(1, 4000) + [""] * 500
    ids = [
        ids
        for start in range(0, 4500, 500)
        for ids in cache(pa.array(texts)[start : start + 500]).to_pylist()
    ]
    assert ids == reference_token_ids(Tokenizer.from_str(definition), texts)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="space"):
        read_tokenizer("unsplit.json", str(tmp_path))


def test_round_trip_digests_match_library_without_shuffle(spark, capsys):
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    doc_ids, texts = zip(
        *to_sorted_tuples(
            Corpus(spark, get_sample_folder()).table("documents"), "doc_id", "text"
        )
    )
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4")).hexdigest())
        + (
            sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer, texts))
    ]
    digests_df = queries.bpe_round_trip(spark, get_sample_folder())
    digests_df.explain()
    plan = capsys.readouterr().out
    assert to_sorted_tuples(digests_df) == expected
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
