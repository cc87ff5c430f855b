"""Tests that vectorised splitting, hashing and packing match pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwire.llm.parcels import (
    pack_by_shard,
    unpack_payloads,
    pack_columns,
    assign_shards,
    sum_by_key,
    unpack_columns,
)
from stockwire.llm.words import (
    mix64,
    ngram_hashes,
    split_alphanumeric,
    split_on_whitespace,
    split_text_batches,
)

hypothesis_settings = settings(deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text("aAé \t\n\x0b\x00\xa0", max_size=40), max_size=6)


def get_word_bytes(words) -> list[bytes]:
    return [words.data[start:end] for start, end in zip(words.starts, words.ends)]


@hypothesis_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_row_boundaries(texts):
    words = split_on_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:], fold_case=True
    )
    expected = [(text or "").encode().lower().split() for text in texts]
    assert list(zip(words.owners(), get_word_bytes(words))) == [
        (row, word) for row, row_words in enumerate(expected) for word in row_words
    ]
    pairs = set(zip(get_word_bytes(words), words.hashes()))
    assert len(pairs) == len(set(get_word_bytes(words))) == len(set(words.hashes()))


def test_long_words_that_differ_anywhere_have_different_hashes():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert (
        len(set(split_on_whitespace(pa.array([" ".join(words * 2)])).hashes())) == 100
    )


def test_split_alphanumeric_ignores_case_and_punctuation():
    words = split_alphanumeric(pa.array(["ÉTÉ—“x1”,\xa0Über。a_b"]))
    assert [word.decode() for word in get_word_bytes(words)] == [
        "été",
        "x1",
        "über",
        "a",
        "b",
    ]


@hypothesis_settings
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 13))
def test_ngram_hashes_are_equal_for_equal_ngrams_only(words, ngram_size):
    hashes = ngram_hashes(mix64(np.array(words, np.int64)), ngram_size)
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_split_text_batches_keeps_all_rows_intact():
    texts = ["a" * 500, None, "b", "c" * 60, "d" * 60, "e"]
    batches = [pa.record_batch({"text": texts})]
    slices = [batch["text"].to_pylist() for batch in split_text_batches(batches, 100)]
    assert sum(slices, []) == texts
    assert len(slices) == 3


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-1, 300))))
def test_packed_integer_columns_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert unpack_columns(pack_columns(columns)).tolist() == columns.tolist()


def test_sharded_rows_sum_by_key_within_each_shard():
    keys = np.arange(1000) % 100
    payloads = pack_by_shard(assign_shards(keys, 7), keys, np.ones_like(keys))
    sums = [
        sum_by_key(*unpack_payloads(payloads[i : i + 1], 2))
        for i in range(len(payloads))
    ]
    assert payloads["shard"].to_pylist() == list(range(7))
    assert sorted(pair for shard in sums for pair in zip(*shard)) == [
        (key, 10) for key in range(100)
    ]
