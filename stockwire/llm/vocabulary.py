"""Open vocabulary for the language model, where each word's token is its 64-bit hash.

Hashes do not compress, so the most frequent words are encoded by rank instead. This only affects
their serialized size: the remaining *rare* words keep their hash and are modelled the same way.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwire.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_by_shard,
    pack_by_shard,
    unpack_payloads,
    pack_columns,
    get_shard_count,
    assign_shards,
    sum_by_key,
)
from stockwire.llm.words import (
    Texts,
    expand_counts,
    mix64,
    run_starts,
    split_text_batches,
)

NO_WORD, START, END, _RARE = range(4)
NUM_RANKS = 1 << 19
NGRAM_PAYLOAD_SCHEMA = f"{PAYLOAD_SCHEMA}, rare binary"

_HASH_SLOTS = 1 << 22
_COUNTED_BYTES = 4 << 20


def tokenize_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text as `START START ... END`, returning all tokens and their text indices.

    Words are case-sensitive runs of letters or runs of symbols. A word that repeats the previous
    one is hashed with its position in that run; otherwise repetition would score as most fluent.
    """
    texts = Texts.of(column)
    words = texts.runs(texts.kinds())
    hashes = words.hashes().view(np.int64)
    text_idx = words.owners()
    _, run_offsets = expand_counts(
        np.diff(run_starts(hashes, text_idx), append=len(hashes))
    )
    hashes[run_offsets > 0] ^= mix64(run_offsets[run_offsets > 0]).view(np.int64)

    token_counts = np.diff(words.bounds) + 3
    tokens = np.full(token_counts.sum(), START)
    tokens[np.arange(len(hashes)) + 3 * text_idx + 2] = hashes
    tokens[np.cumsum(token_counts) - 1] = END
    return tokens, np.repeat(np.arange(len(token_counts)), token_counts)


def ranked_words(texts: DataFrame) -> np.ndarray:
    """Return tokens in rank order: reserved tokens, then the most frequent words in `text`."""
    num_shards = get_shard_count(texts)
    max_words_per_shard = (NUM_RANKS - _RARE - 1) // num_shards

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _COUNTED_BYTES):
            tokens = np.concatenate(
                [
                    tokenize_texts(batch["text"])[0]
                    for batch in split_text_batches([block])
                ]
            )
            words, counts = np.unique(tokens[is_rare(tokens)], return_counts=True)
            yield pack_by_shard(assign_shards(words, num_shards), words, counts)

    def select_top_words(payloads: pa.Table) -> pa.Table:
        words, counts = sum_by_key(*unpack_payloads(payloads, 2))
        top_idx = np.argsort(-counts)[:max_words_per_shard]
        return pa.table({"word": words[top_idx], "count": counts[top_idx]})

    partial_counts = group_by_shard(texts.mapInArrow(count_words, PAYLOAD_SCHEMA))
    top_words = partial_counts.applyInArrow(
        select_top_words, "word long, count long"
    ).toArrow()
    return np.r_[
        : _RARE + 1,
        top_words["word"].to_numpy()[np.argsort(-top_words["count"].to_numpy())],
    ]


def make_rank_encoder(ranked_tokens: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that replaces tokens with their ranks.

    If ranked tokens collide in a hash slot, only the one with the smallest rank is replaced.
    """
    slots = np.full(_HASH_SLOTS, len(ranked_tokens) - 1, np.int32)
    np.minimum.at(
        slots,
        ranked_tokens & _HASH_SLOTS - 1,
        np.arange(len(ranked_tokens), dtype=np.int32),
    )

    def encode_ranks(tokens: np.ndarray) -> np.ndarray:
        ranks = slots.take(tokens & _HASH_SLOTS - 1)
        return np.where(ranked_tokens.take(ranks) == tokens, ranks, tokens)

    return encode_ranks


def is_rare(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are hashes rather than ranks."""
    return tokens.view(np.uint64) >= NUM_RANKS


def packing_order(
    first_tokens: np.ndarray, second_tokens: np.ndarray, kind: str | None = None
) -> np.ndarray:
    """Return indices that sort rows by their first two tokens to minimize payload size."""
    first_tokens, second_tokens = (
        np.where(is_rare(tokens), _RARE, tokens)
        for tokens in (first_tokens, second_tokens)
    )
    return np.argsort(first_tokens * NUM_RANKS + second_tokens, kind=kind)


def pack_ngrams_by_shard(
    shard_ids: np.ndarray,
    *columns: np.ndarray,
    first: int = 0,
    order: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack n-gram rows like `pack_by_shard`, storing rare tokens in a separate column.

    The three columns starting at index `first` hold the tokens. Rows are packed in `order`, if
    given. Only one shard's rows are copied at a time.
    """
    shard_sizes = np.bincount(shard_ids)
    shard_ids = shard_ids.astype(np.min_scalar_type(len(shard_sizes)))
    if order is None:
        order = np.argsort(shard_ids, kind="stable")
    else:
        order = order[np.argsort(shard_ids[order], kind="stable")]
    non_empty_shards, payloads, rare_payloads = np.flatnonzero(shard_sizes), [], []
    for row_idx in np.split(order, np.cumsum(shard_sizes[non_empty_shards]))[:-1]:
        shard_columns = [column[row_idx] for column in columns]
        tokens = np.column_stack(shard_columns[first : first + 3])
        rare_idx = np.flatnonzero(is_rare(tokens))
        rare_payloads.append(tokens.take(rare_idx).tobytes())
        tokens.put(rare_idx, _RARE)
        payloads.append(
            pack_columns(
                [*shard_columns[:first], *tokens.T, *shard_columns[first + 3 :]]
            )
        )
    payloads, rare_payloads = (
        pa.array(values, pa.binary()) for values in (payloads, rare_payloads)
    )
    return pa.record_batch(
        {
            "shard": non_empty_shards.astype(np.int32),
            "parcel": payloads,
            "rare": rare_payloads,
        }
    )


def unpack_ngrams(payloads: pa.Table, num_columns: int, first: int = 0) -> np.ndarray:
    """Unpack `pack_ngrams_by_shard` payloads into `num_columns` columns, restoring rare tokens."""
    columns = unpack_payloads(payloads, num_columns)
    tokens = columns[first : first + 3].T
    tokens[tokens == _RARE] = np.frombuffer(
        b"".join(payloads["rare"].to_pylist()), np.int64
    )
    return columns
