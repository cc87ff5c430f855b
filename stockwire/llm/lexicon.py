"""Map the distinct words of a corpus to token ids, so each word is segmented only once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, log2
from sentencepiece import SentencePieceProcessor

from stockwire.llm.lattice import segment_words
from stockwire.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_by_shard,
    pack_rows_by_shard,
    get_shard_count,
    assign_shards,
    unpack_rows,
)
from stockwire.llm.pieces import TOKEN_ID_DTYPE, PieceModel
from stockwire.llm.words import Texts, Words, split_text_batches
from stockwire.operators.staging import stage

BLOCK_BYTES = 2 << 20

# A path's encoded score grows with word length, so the aggregate would be quadratic on longer words.
_MAX_LATTICE_WORD_LENGTH = 256
# Target number of characters per task, small enough to group the lattice edges in memory.
_CHARS_PER_TASK = 300_000
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})
# The protocol buffer field `normalizer_spec { add_dummy_prefix: false }`.
_NO_LEADING_SPACE = bytes.fromhex("1a021800")


def build_lexicon(texts_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct `word` in the `text` column with its `count` and packed token `ids`.

    Words that are too long for the lattice fall back to the sentencepiece package.
    """
    breaks = model.breaks
    serialised = model.serialised
    num_shards = get_shard_count(texts_df)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = split_text_batches([batch], BLOCK_BYTES)
            split_blocks = (breaks.split(block["text"]) for block in blocks)
            counts = _sum_word_counts(
                [words, np.bincount(indices)] for words, indices, _ in split_blocks
            )
            # Sort by word length, then count, for better compression.
            counts = counts.take(
                np.lexsort([counts["count"], pc.binary_length(counts["word"])])
            )
            yield from pack_rows_by_shard(
                assign_shards(_hash_words(counts["word"]), num_shards), counts
            )

    def merge_counts(payloads: pa.Table) -> pa.Table:
        return pa.table(
            _sum_word_counts(
                unpack_rows(payload).columns for payload in payloads["parcel"]
            )
        )

    def segment_long_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            processor = SentencePieceProcessor(
                model_proto=serialised + _NO_LEADING_SPACE
            )
            ids = (
                np.array(processor.encode(word.as_py()), TOKEN_ID_DTYPE)
                for word in batch["word"]
            )
            yield batch.append_column("ids", pa.array(map(bytes, ids), pa.binary()))

    word_counts = group_by_shard(texts_df.mapInArrow(count_words, PAYLOAD_SCHEMA))
    word_counts = stage(
        word_counts.applyInArrow(merge_counts, "word string, count long")
    )
    short_words_df = word_counts.where(_fits_lattice())
    long_words_df = word_counts.where(~_fits_lattice())
    num_partitions = (
        short_words_df.agg(F.sum(length("word"))).first()[0] or 0
    ) // _CHARS_PER_TASK + 1
    segmented_df = segment_words(
        short_words_df.repartition(num_partitions, "word"), model
    )
    return segmented_df.union(
        long_words_df.mapInArrow(segment_long_words, segmented_df.schema)
    )


def is_frequent_word(lexicon_df: DataFrame, max_words: int) -> Column:
    """Return a predicate that selects up to `max_words` of the most frequent short words."""
    count_bin = floor(log2("count") * 4)
    histogram = sorted(
        lexicon_df.where(_fits_lattice()).groupBy(count_bin).count().collect(),
        reverse=True,
    )
    over_limit = np.cumsum([num_words for _, num_words in histogram]) > max_words
    return _fits_lattice() & (
        count_bin > (histogram[over_limit.argmax()][0] if over_limit.any() else -1)
    )


class WordTable(NamedTuple):
    """Lookup table for part of a lexicon. Sorted `hashes` map to `rows` in a third of a dict's memory."""

    hashes: np.ndarray
    rows: pa.Array
    entries: pa.RecordBatch

    @classmethod
    def of(cls, entries: pa.Table) -> "WordTable":
        """Build a lookup table from words and their token ids."""
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *map(_hash_words, entries["word"].chunks)]
        )
        row_indices = np.argsort(hashes).astype(np.int32)
        columns = [column.combine_chunks() for column in entries.columns]
        return cls(
            hashes[row_indices],
            pa.array(row_indices),
            pa.record_batch(columns, entries.schema),
        )

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, or null if the word is not in the table."""
        pending = np.argsort(hashes := _hash_words(words))
        positions = np.empty_like(pending)
        is_missing = np.ones(len(words), bool)
        positions[pending] = np.searchsorted(self.hashes, hashes[pending])
        while len(pending := pending[positions[pending] < len(self.hashes)]):
            pending = pending[self.hashes[positions[pending]] == hashes[pending]]
            candidates = self.entries["word"].take(self.rows.take(positions[pending]))
            is_missing[pending] = pc.not_equal(candidates, words.take(pending))
            pending = pending[is_missing[pending]]
            positions[pending] += 1
        return self.entries["ids"].take(
            self.rows.take(pa.array(positions, mask=is_missing))
        )


def _sum_word_counts(partial_counts: Iterable[list]) -> pa.RecordBatch:
    words, counts = pa.concat_batches(
        [pa.record_batch(part, _WORD_COUNTS_SCHEMA) for part in partial_counts]
    ).columns
    words = words.dictionary_encode()
    totals = np.bincount(words.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    return pa.record_batch([words.dictionary, totals], _WORD_COUNTS_SCHEMA)


def _fits_lattice() -> Column:
    return length("word") <= _MAX_LATTICE_WORD_LENGTH


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = Texts.of(words)
    return Words(data, offsets[:-1], offsets[1:], offsets[:0]).hashes()
