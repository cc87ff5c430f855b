"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) in sharded tables.

Interpolation is written as a product, `P(w | u v) = U * b(w) * g(v) * b(v w) * g(u v) * b(u v w)`,
where `U` is the unknown-word probability, `g` is a context's backoff weight and `b` is the boost
for an observed n-gram. Every unigram, bigram and trigram in the training corpus therefore has a
single factor, `b * g`, and unseen n-grams have a factor of 1.

The factors for `u v`, `u v w` and a rare `v` are co-located in one shard, so scoring joins one row
per token against the model. Only a fixed number of frequent words and their factors are broadcast.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod

from stockwire.llm.documents import select_texts_with_id, sanitize_text
from stockwire.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_by_shard,
    pack_by_shard,
    unpack_payloads,
    pack_columns,
    get_shard_count,
    assign_shards,
    sum_by_key,
    unpack_columns,
)
from stockwire.llm.tallies import to_sparse_batch, sum_partition_arrays
from stockwire.llm.vocabulary import (
    END,
    NGRAM_PAYLOAD_SCHEMA,
    NO_WORD,
    NUM_RANKS,
    pack_ngrams_by_shard,
    unpack_ngrams,
    is_rare,
    packing_order,
    ranked_words,
    make_rank_encoder,
    tokenize_texts,
)
from stockwire.llm.words import (
    distinct,
    expand_counts,
    mix64,
    index_of_sorted,
    run_starts,
    split_text_batches,
)
from stockwire.operators.lookups import has_small_sources
from stockwire.operators.staging import stage, stage_parts
from stockwire.session import override_conf, filter_unset_conf

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_BYTES = 6 << 20
_CONCAT_BYTES = 2 << 20
_PIECE_ROWS = 1 << 17
# Number of parts to split large inputs into. Only one part's shuffle data is on disk at a time.
PARTS = 6
# Log probabilities are quantized to multiples of this unit so that sums are order-independent.
_LOG_UNIT = 2.0**-16
# Fallback discounts for counts of 0, 1, 2 and 3+ when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_LOAD_SAMPLE_FRACTION = 0.02
_MODEL_SCHEMA = f"{PAYLOAD_SCHEMA}, words int, start long"


class SmoothingParams(NamedTuple):
    """Discounts per n-gram order, the distinct bigram count and the unknown-word probability."""

    word_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    bigrams: int
    unknown: float


class _Windows(NamedTuple):
    """A batch and the window (u, v, w) for each bigram `u v` in it. `NO_WORD` follows `END`."""

    rows: pa.RecordBatch
    firsts: np.ndarray
    middles: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, encode: Callable[[np.ndarray], np.ndarray]
    ) -> "_Windows":
        tokens = np.r_[encode(tokenize_texts(batch["text"])[0]), NO_WORD]
        in_text = tokens[:-2] != END
        firsts, middles, lasts = (
            tokens[offset:][: len(in_text)][in_text] for offset in range(3)
        )
        return cls(batch, firsts, middles, np.where(middles == END, NO_WORD, lasts))


class _WordFigures(NamedTuple):
    """Corpus-wide statistics for the words in a shard's bigrams.

    Attributes:
        is_home: 1 in exactly one of the shards that contain the word.
        precedents: Number of distinct tokens that precede the word.
        seen: Sum of the continuation counts of the bigrams that start with the word.
        bigrams: Number of those bigrams with a count of 1, 2, 3, 4 and 5+.
        trigrams: The same histogram for trigrams with the word in the middle position.
    """

    words: np.ndarray
    is_home: np.ndarray
    precedents: np.ndarray
    seen: np.ndarray
    bigrams: np.ndarray
    trigrams: np.ndarray

    WIDTH = 14

    @classmethod
    def of(cls, columns: np.ndarray) -> "_WordFigures":
        return cls(*columns[:4], *np.split(columns[4:], 2))


class _Shard(NamedTuple):
    """One shard of the model. A cost is the negative logarithm of a factor.

    Attributes:
        rare: The shard's rare words in ascending order, indexed starting at `NUM_RANKS`.
        bigrams: Sorted `_pack_pair(v, u)` keys for each `u v`, and their costs. Unigrams are stored
            with u set to `NO_WORD`.
        trigrams: Sorted keys packing the index of `u v` with w for each `u v w`, and their costs.
    """

    rare: np.ndarray
    bigrams: tuple[np.ndarray, np.ndarray]
    trigrams: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, pieces: pa.Table) -> "_Shard":
        pieces = pieces.sort_by("start")
        rare, *higher_orders = (
            pieces.filter(pc.equal(pieces["words"], n)) for n in (1, 2, 3)
        )
        tables = (unpack_payloads(payloads, 3) for payloads in higher_orders)
        return cls(
            unpack_payloads(rare, 1)[0],
            *((_pack_pair(*table[:2]), table[2].copy()) for table in tables),
        )

    def pieces(self, shard: int) -> pa.Table:
        higher_orders = (
            [keys >> 32, keys & 0xFFFFFFFF, costs] for keys, costs in self[1:]
        )
        rows = [
            (
                shard,
                pack_columns([column[start:][:_PIECE_ROWS] for column in columns]),
                n,
                start,
            )
            for n, columns in enumerate([[self.rare], *higher_orders], 1)
            for start in range(0, len(columns[0]), _PIECE_ROWS)
        ]
        columns = map(
            pa.array, zip(*rows), (pa.int32(), pa.binary(), pa.int32(), pa.int64())
        )
        return pa.table(list(columns), ["shard", "parcel", "words", "start"])

    def costs(self, tokens: np.ndarray) -> np.ndarray:
        """Return the summed costs of `u v w`, `u v` and a rare `v` for the columns (u, v, w)."""
        firsts, middles, lasts = _index_rare_tokens(self.rare, tokens)
        context_idx, costs = _lookup_costs(*self.bigrams, _pack_pair(middles, firsts))
        seen_idx = np.flatnonzero(context_idx >= 0)
        rare_idx = np.flatnonzero(middles >= NUM_RANKS)
        costs[seen_idx] += _lookup_costs(
            *self.trigrams, _pack_pair(context_idx[seen_idx], lasts[seen_idx])
        )[1]
        costs[rare_idx] += _lookup_costs(
            *self.bigrams, _pack_pair(middles[rare_idx], NO_WORD)
        )[1]
        return costs


@dataclass(frozen=True)
class KneserNey:
    """A trained model: serialized `_Shard` chunks, plus the broadcast frequent words and costs."""

    shards: int
    costs: DataFrame
    smoothing: SmoothingParams
    ranked: Broadcast
    ranked_costs: Broadcast

    @classmethod
    def train(cls, trusted_df: DataFrame, parts: int = PARTS) -> "KneserNey":
        """Train on all words and trigrams in `text`. An empty corpus gives any text perplexity 1."""
        spark, num_shards = trusted_df.sparkSession, get_shard_count(trusted_df)
        texts_df = trusted_df.select(sanitize_text().alias("text"))
        parts = 1 if has_small_sources(texts_df) else parts
        vocab = smoothing = vocab_costs = None

        def count_trigrams(slices: Iterator[_Windows]) -> pa.RecordBatch:
            trigrams = _count_block_trigrams(slices)
            return pack_ngrams_by_shard(
                _assign_bigram_shards(*trigrams[:2], num_shards), *trigrams
            )

        def build_lower_order_parts() -> Iterator[DataFrame]:
            nonlocal vocab, smoothing, vocab_costs
            vocab = spark.sparkContext.broadcast(ranked_words(texts_df))
            by_suffix_df = stage(
                texts_df.mapInArrow(
                    _make_block_mapper(count_trigrams, vocab), NGRAM_PAYLOAD_SCHEMA
                )
            )
            stats_df = stage(_aggregate_word_stats(by_suffix_df, num_shards))
            smoothing = _estimate_smoothing(stats_df)
            vocab_costs = spark.sparkContext.broadcast(
                _compute_costs_by_rank(stats_df, smoothing)
            )
            input_parts = (
                _parts(df, col("shard"), parts) for df in (by_suffix_df, stats_df)
            )
            for part_dfs in zip(*input_parts):
                yield _estimate_lower_orders(*part_dfs, smoothing, num_shards)

        def build_model_parts() -> Iterator[DataFrame]:
            for part_df in _parts(
                stage_parts(spark, build_lower_order_parts), col("shard"), parts
            ):
                yield _build_model_shards(part_df, smoothing)

        with limit_arrow_batch_size(spark):
            model_df = stage_parts(spark, build_model_parts)
        return cls(num_shards, model_df, smoothing, vocab, vocab_costs)

    def perplexities(self, docs_df: DataFrame, parts: int = PARTS) -> DataFrame:
        """Return one row per `doc_id` with `n_tokens` (including the end token) and `perplexity`.

        Duplicate rows add to the token count but leave the perplexity unchanged. Rows with a null
        ID are not scored.
        """
        parts = _parts(
            select_texts_with_id(docs_df),
            F.hash("doc_id"),
            1 if has_small_sources(docs_df) else parts,
        )
        with limit_arrow_batch_size(docs_df.sparkSession):
            salt_counts = self._lanes(docs_df)
            scored_dfs = (
                self._scored(part_df, salt_counts, -(-self.shards // len(parts)))
                for part_df in parts
            )
            return stage_parts(docs_df.sparkSession, lambda: scored_dfs)

    def _scored(
        self, docs_df: DataFrame, salt_counts: np.ndarray, num_reducers: int
    ) -> DataFrame:
        unknown_prob = self.smoothing.unknown
        num_shards = self.shards
        vocab = self.ranked
        vocab_costs = self.ranked_costs
        bucket_offsets = np.cumsum(salt_counts) - salt_counts

        def assign_buckets(windows: _Windows) -> list[np.ndarray]:
            batch, *tokens = windows
            doc_ids = batch["doc_id"].to_numpy()
            shard_ids = _assign_bigram_shards(*tokens[:2], num_shards)
            doc_ids = np.repeat(
                doc_ids, np.diff(np.flatnonzero(tokens[1] == END), prepend=-1)
            )
            buckets = bucket_offsets[shard_ids]
            skewed_idx = np.flatnonzero((salt_counts > 1)[shard_ids])
            buckets[skewed_idx] += assign_shards(
                doc_ids[skewed_idx], salt_counts[shard_ids[skewed_idx]]
            )
            return [buckets.astype(np.int32), doc_ids, *tokens]

        def pack_windows(slices: Iterator[_Windows]) -> pa.RecordBatch:
            return pack_ngrams_by_shard(
                *_concat_parts(map(assign_buckets, slices)), first=1
            )

        def score_bucket(model: pa.Table, payloads: pa.Table) -> pa.Table:
            shard = _Shard.of(model)
            partial_sums = [np.empty((3, 0), np.int64)]
            sizes = pc.binary_length(payloads["parcel"]).to_numpy()
            chunk_starts = run_starts(np.cumsum(sizes) // _CONCAT_BYTES)
            for offset, length in zip(
                chunk_starts, np.diff(chunk_starts, append=len(sizes))
            ):
                columns = unpack_ngrams(payloads.slice(offset, length), 4, first=1)
                doc_ids, middles, doc_starts = (
                    columns[0],
                    columns[2],
                    run_starts(columns[0]),
                )
                unigram_costs = vocab_costs.value[
                    np.where(is_rare(middles), NO_WORD, middles)
                ]
                metrics = shard.costs(columns[1:]) + unigram_costs, middles != END
                partial_sums.append(
                    [
                        doc_ids[doc_starts],
                        *(np.add.reduceat(metric, doc_starts) for metric in metrics),
                    ]
                )
            doc_ids, costs, token_counts = sum_by_key(
                *np.concatenate(partial_sums, axis=1)
            )
            return pa.table(
                pack_by_shard(
                    assign_shards(doc_ids, num_reducers), doc_ids, costs, token_counts
                )
            )

        def compute_perplexity(payloads: pa.Table) -> pa.Table:
            doc_ids, costs, token_counts = sum_by_key(*unpack_payloads(payloads, 3))
            perplexity = np.exp(costs * _LOG_UNIT / token_counts) / unknown_prob
            return pa.table(
                {"doc_id": doc_ids, "n_tokens": token_counts, "perplexity": perplexity}
            )

        bounds = f"array({', '.join(map(str, [*bucket_offsets, salt_counts.sum()]))})"
        shard_buckets = expr(f"sequence({bounds}[shard], {bounds}[shard + 1] - 1)")
        model_side = self.costs.withColumn("shard", explode(shard_buckets))
        doc_side = docs_df.mapInArrow(
            _make_block_mapper(pack_windows, vocab, ordered_by="doc_id"),
            NGRAM_PAYLOAD_SCHEMA,
        )
        model_side, doc_side = (
            group_by_shard(df, int(salt_counts.sum())) for df in (model_side, doc_side)
        )
        grouped_sums = group_by_shard(
            model_side.cogroup(doc_side).applyInArrow(score_bucket, PAYLOAD_SCHEMA),
            num_reducers,
        )
        return grouped_sums.applyInArrow(
            compute_perplexity, "doc_id long, n_tokens long, perplexity double"
        )

    def _lanes(self, docs_df: DataFrame) -> np.ndarray:
        """Estimate join skew from a document sample and return each shard's salt bucket count."""
        num_shards, vocab = self.shards, self.ranked

        def count_by_shard(slices: Iterator[_Windows]) -> pa.RecordBatch:
            shard_ids = (
                _assign_bigram_shards(windows.firsts, windows.middles, num_shards)
                for windows in slices
            )
            return to_sparse_batch(
                sum(np.bincount(ids, minlength=num_shards) for ids in shard_ids)
            )

        sample_df = select_texts_with_id(docs_df).sample(_LOAD_SAMPLE_FRACTION, seed=0)
        loads = sum_partition_arrays(
            sample_df, _make_block_mapper(count_by_shard, vocab), num_shards
        )
        return np.maximum(np.rint(loads / max(loads.mean(), 1)), 1).astype(np.int64)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at one block, unless the session already sets a batch size.

    By default a batch can reach 64 MB, and it is held twice off-heap and once in the Python worker.
    """
    return override_conf(
        spark, filter_unset_conf(spark, {_BATCH_BYTES_CONF: str(_BLOCK_BYTES)})
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the frequencies of counts 1 to 4."""
    freqs = counts_of_counts[:4].astype(float)
    if freqs.all():
        counts = np.arange(1, 4)
        scale = freqs[0] / (freqs[0] + 2 * freqs[1])
        discounts = counts - (counts + 1) * scale * freqs[1:] / freqs[:-1]
        if (discounts > 0).all():
            return np.r_[0, discounts]
    return np.array(_DEFAULT_DISCOUNTS)


def _extend_ngram_hashes(keys: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
    return mix64(keys + tokens).view(np.int64)


def _hash_ngrams(*tokens: np.ndarray) -> np.ndarray:
    """Hash n-grams given as one token array per position."""
    return reduce(_extend_ngram_hashes, tokens, 0)


def _assign_bigram_shards(
    firsts: np.ndarray, seconds: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return each bigram's shard. A bigram ending in a rare word is co-located with that word."""
    return assign_shards(
        np.where(is_rare(seconds), NO_WORD, firsts) * NUM_RANKS + seconds, num_shards
    )


def _parts(df: DataFrame, key: Column, count: int) -> list[DataFrame]:
    """Split a DataFrame into `count` parts by `key` modulo `count`."""
    return [df.where(pmod(key, count) == part) for part in range(count)]


def _index_rare_tokens(rare: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Replace each rare token with `NUM_RANKS` plus its index in `rare`, or -1 if it is missing."""
    rare_idx = np.flatnonzero(is_rare(tokens))
    token_ids = tokens.copy()
    positions = index_of_sorted(rare, token_ids.take(rare_idx))
    token_ids.put(rare_idx, np.where(positions < 0, -1, positions + NUM_RANKS))
    return token_ids


def _pack_pair(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    """Pack two integers into one 64-bit key, which is negative if either input is."""
    return high << 32 | low


def _lookup_costs(
    sorted_keys: np.ndarray, costs: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each key's index in `sorted_keys` and its cost, or -1 and 0 if it is missing."""
    order = np.argsort(keys)
    indices = np.empty_like(keys)
    indices[order] = index_of_sorted(sorted_keys, keys[order])
    return indices, np.where(indices < 0, 0, costs[indices] if len(costs) else 0)


def _quantize_log_cost(factors: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(factors) / _LOG_UNIT).astype(np.int64)


def _concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate parts column by column, releasing each column's inputs once they are copied."""
    columns = list(zip(*parts))
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _reorder(columns: Iterable[np.ndarray], order: np.ndarray) -> None:
    """Apply the permutation `order` to each column in place."""
    for column in columns:
        column[:] = column[order]


def _sum_trigram_counts(trigrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Group the columns (v, w, u, count) by trigram `u v w` and sum the counts."""
    middles, lasts, firsts, counts = trigrams
    order, starts = _runs(_hash_ngrams(firsts, middles, lasts))
    order, counts = order[starts], np.add.reduceat(counts[order], starts)
    return [middles[order], lasts[order], firsts[order], counts]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the start offset of each run of equal sorted keys."""
    order = np.argsort(keys)
    return order, run_starts(keys[order])


def _count_block_trigrams(slices: Iterable[_Windows]) -> list[np.ndarray]:
    """Count a block's trigrams, returning the columns of `_sum_trigram_counts` in packing order.

    Trigrams of three frequent words are packed by rank into a single integer sort key.
    """

    def split_by_rarity(windows: _Windows) -> list[np.ndarray]:
        _, firsts, middles, lasts = windows
        is_complete = middles != END
        has_rare = is_rare(middles | lasts | firsts)
        keys = (middles * NUM_RANKS + lasts) * NUM_RANKS + firsts
        rare_idx = np.flatnonzero(is_complete & has_rare)
        return [
            keys[is_complete & ~has_rare],
            middles[rare_idx],
            lasts[rare_idx],
            firsts[rare_idx],
        ]

    def count_trigrams() -> Iterator[list[np.ndarray]]:
        keys, *rare_trigrams = _concat_parts(map(split_by_rarity, slices))
        rare_trigrams = _sum_trigram_counts(
            [*rare_trigrams, np.ones_like(rare_trigrams[0])]
        )
        _reorder(rare_trigrams, packing_order(*rare_trigrams[:2]))
        keys, counts = np.unique(keys, return_counts=True)
        yield [
            keys // NUM_RANKS**2,
            keys // NUM_RANKS & NUM_RANKS - 1,
            keys & NUM_RANKS - 1,
            counts,
        ]
        yield rare_trigrams

    trigrams = _concat_parts(count_trigrams())
    _reorder(trigrams, packing_order(*trigrams[:2], kind="stable"))
    return trigrams


def _group_by_suffix_bigram(
    middles: np.ndarray, lasts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each trigram's suffix (`v w`) index, and each suffix's v, w and continuation count."""
    _, suffix_idx, counts = np.unique(
        _hash_ngrams(middles, lasts), return_inverse=True, return_counts=True
    )
    representative_idx = np.empty_like(counts)
    representative_idx[suffix_idx] = np.arange(len(suffix_idx))
    return suffix_idx, middles[representative_idx], lasts[representative_idx], counts


def _make_block_mapper(
    process_block: Callable[[Iterator[_Windows]], pa.RecordBatch],
    vocab: Broadcast,
    ordered_by: str | None = None,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that passes each block to `process_block` in small slices.

    None of a block's arrays are retained after it has been processed.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_rank_encoder(vocab.value)
        for block in split_text_batches(batches, _BLOCK_BYTES):
            slices = split_text_batches(
                [block.sort_by(ordered_by) if ordered_by else block]
            )
            yield process_block(_Windows.of(batch, encode) for batch in slices)

    return map_partition


def _aggregate_word_stats(by_suffix_df: DataFrame, num_shards: int) -> DataFrame:
    """Sum word statistics across shards and return each shard's totals as `_WordFigures` payloads."""

    def compute_partials(payloads: pa.Table) -> pa.Table:
        middles, lasts, _, counts = _sum_trigram_counts(unpack_ngrams(payloads, 4))
        suffix_idx, middles, lasts, continuations = _group_by_suffix_bigram(
            middles, lasts
        )
        words, inverse = np.unique(np.r_[middles, lasts], return_inverse=True)
        (middle_idx, last_idx), num_words = np.split(inverse, 2), len(words)

        def build_histogram(
            word_idx: np.ndarray, ngram_counts: np.ndarray
        ) -> np.ndarray:
            bins = (np.minimum(ngram_counts, 5) - 1) * num_words + word_idx
            return np.bincount(bins, minlength=5 * num_words).reshape(5, num_words)

        source_shards = np.full(num_words, payloads["shard"][0].as_py())
        sums = (
            np.bincount(word_idx, minlength=num_words)
            for word_idx in (last_idx, middle_idx[suffix_idx])
        )
        histograms = *build_histogram(middle_idx, continuations), *build_histogram(
            middle_idx[suffix_idx], counts
        )
        return pa.table(
            pack_by_shard(
                assign_shards(words, num_shards),
                words,
                source_shards,
                *sums,
                *histograms,
            )
        )

    def merge_partials(payloads: pa.Table) -> pa.Table:
        words, source_shards, *partials = unpack_payloads(payloads, _WordFigures.WIDTH)
        order = np.argsort(words)
        starts = run_starts(words := words[order])
        word_idx, rank = expand_counts(np.diff(starts, append=len(words)))
        totals = (
            np.add.reduceat(column[order], starts)[word_idx] for column in partials
        )
        return pa.table(pack_by_shard(source_shards[order], words, rank == 0, *totals))

    partials_df = group_by_shard(by_suffix_df).applyInArrow(
        compute_partials, PAYLOAD_SCHEMA
    )
    return group_by_shard(partials_df).applyInArrow(merge_partials, PAYLOAD_SCHEMA)


def _estimate_smoothing(stats_df: DataFrame) -> SmoothingParams:
    def sum_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((3, 5), np.int64)
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            stats = _WordFigures.of(unpack_columns(payload.as_py()))
            continuations = np.minimum(stats.precedents, 5) * stats.is_home
            histograms[0] += np.bincount(continuations, minlength=6)[1:]
            histograms[1:] += (
                stats.bigrams @ stats.is_home,
                stats.trigrams @ stats.is_home,
            )
        yield to_sparse_batch(histograms)

    unigram_hist, bigram_hist, _ = histograms = sum_partition_arrays(
        stats_df, sum_histograms, (3, 5)
    ).astype(np.int64)
    discounts = [estimate_discounts(histogram) for histogram in histograms]
    # The discounted unigram mass is spread uniformly over the known words and the unknown word.
    reserved_mass = (
        discounts[0][[1, 2, 3, 3, 3]] @ unigram_hist / bigram_hist.sum()
        if unigram_hist.any()
        else 1
    )
    return SmoothingParams(
        *discounts,
        int(bigram_hist.sum()),
        float(reserved_mass / (unigram_hist.sum() + 1)),
    )


def _compute_unigram_weights(
    stats: _WordFigures, smoothing: SmoothingParams
) -> tuple[np.ndarray, ...]:
    """Return each word's `P(w)`, total bigram discount, backoff weight `g(w)` and factor cost."""
    discounted_counts = (
        stats.precedents - smoothing.word_discounts[np.minimum(stats.precedents, 3)]
    )
    unigram_prob = discounted_counts / smoothing.bigrams + smoothing.unknown
    total_discount = smoothing.bigram_discounts[[1, 2, 3, 3, 3]] @ stats.bigrams
    backoff = np.divide(
        total_discount,
        stats.seen,
        out=np.ones(len(discounted_counts)),
        where=stats.seen > 0,
    )
    return (
        unigram_prob,
        total_discount,
        backoff,
        _quantize_log_cost(unigram_prob * backoff / smoothing.unknown),
    )


def _compute_costs_by_rank(
    stats_df: DataFrame, smoothing: SmoothingParams
) -> np.ndarray:
    """Return the cost of `b(w) * g(w)` for each frequent word, indexed by rank."""

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(NUM_RANKS, np.int64)
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            stats = _WordFigures.of(unpack_columns(payload.as_py()))
            frequent_mask = (stats.is_home == 1) & ~is_rare(stats.words)
            costs[stats.words[frequent_mask]] = _compute_unigram_weights(
                stats, smoothing
            )[-1][frequent_mask]
        yield to_sparse_batch(costs)

    return sum_partition_arrays(stats_df, compute_costs, NUM_RANKS).astype(np.int32)


def _estimate_lower_orders(
    by_suffix_df: DataFrame,
    stats_df: DataFrame,
    smoothing: SmoothingParams,
    num_shards: int,
) -> DataFrame:
    """Return (v, u, w, count, cost of `P(w | v)`) payloads, computed per `v w`, sharded by `u v`.

    Rows with a count of 0 have no w. They hold the cost of `b(u v)`, or of `b(v) * g(v)` if u is
    also absent.
    """

    def estimate_shard(payloads: pa.Table, stats_payloads: pa.Table) -> pa.Table:
        middles, lasts, firsts, counts = _sum_trigram_counts(unpack_ngrams(payloads, 4))
        unigrams, bigrams, suffix_costs = compute_lower_order_costs(
            middles, lasts, stats_payloads
        )
        trigrams = middles, firsts, lasts, counts, suffix_costs
        return pa.Table.from_batches(
            [pack_by_context(*ngrams) for ngrams in (unigrams, bigrams, trigrams)]
        )

    def compute_lower_order_costs(
        middles: np.ndarray, lasts: np.ndarray, stats_payloads: pa.Table
    ) -> tuple:
        suffix_idx, *bigrams, continuations = _group_by_suffix_bigram(middles, lasts)
        word_weights = map(compute_word_weights, stats_payloads["parcel"])
        words, rare_mask, unigram_prob, total_discount, backoff, word_costs = (
            _concat_parts(word_weights)
        )
        order = np.argsort(words)
        middle_idx, last_idx = (
            order[index_of_sorted(words[order], tokens)] for tokens in bigrams
        )
        discounted_counts = (
            continuations - smoothing.bigram_discounts[np.minimum(continuations, 3)]
        )
        boosts = 1 + discounted_counts / (
            total_discount[middle_idx] * unigram_prob[last_idx]
        )
        suffix_costs = _quantize_log_cost(
            unigram_prob[last_idx] * backoff[middle_idx] * boosts
        )
        rare_unigrams = words[rare_mask], NO_WORD, NO_WORD, 0, word_costs[rare_mask]
        return (
            rare_unigrams,
            (*bigrams[::-1], NO_WORD, 0, _quantize_log_cost(boosts)),
            suffix_costs[suffix_idx],
        )

    def compute_word_weights(payload: pa.Scalar) -> list[np.ndarray]:
        stats = _WordFigures.of(unpack_columns(payload.as_py()))
        rare_mask = (stats.is_home == 1) & is_rare(stats.words)
        return [
            stats.words.copy(),
            rare_mask,
            *_compute_unigram_weights(stats, smoothing),
        ]

    def pack_by_context(*columns: np.ndarray | int) -> pa.RecordBatch:
        columns = np.broadcast_arrays(*columns)
        middles, firsts = columns[:2]
        order = packing_order(middles, firsts)
        return pack_ngrams_by_shard(
            _assign_bigram_shards(firsts, middles, num_shards), *columns, order=order
        )

    return (
        group_by_shard(by_suffix_df)
        .cogroup(group_by_shard(stats_df))
        .applyInArrow(estimate_shard, NGRAM_PAYLOAD_SCHEMA)
    )


def _build_model_shards(
    lower_orders_df: DataFrame, smoothing: SmoothingParams
) -> DataFrame:
    """Build each model shard and serialize it in chunks."""

    def unpack_shard(payloads: pa.Table) -> tuple[np.ndarray, ...]:
        tokens, counts_and_costs = np.split(unpack_ngrams(payloads, 5), [3])
        rare = distinct(tokens[is_rare(tokens)])
        for column in tokens:
            column[:] = _index_rare_tokens(rare, column)
        # Copy, because a view would keep all five columns in memory.
        return (
            rare,
            _pack_pair(*tokens[:2]),
            tokens[2].astype(np.uint32),
            *counts_and_costs.copy(),
        )

    def build_shard(payloads: pa.Table) -> _Shard:
        rare, contexts, lasts, counts, costs = unpack_shard(payloads)
        contexts, context_idx = np.unique(contexts, return_inverse=True)
        discounts = smoothing.trigram_discounts[np.minimum(counts, 3)]
        total_count, total_discount = (
            np.bincount(context_idx, values) for values in (counts, discounts)
        )
        context_costs = _quantize_log_cost(
            np.divide(
                total_discount,
                total_count,
                out=np.ones(len(total_count)),
                where=total_count > 0,
            )
        )
        context_costs[context_idx[counts == 0]] += costs[counts == 0]
        trigram_idx = np.flatnonzero(counts)
        context_idx, lasts, costs = (
            context_idx[trigram_idx],
            lasts[trigram_idx],
            costs[trigram_idx],
        )
        counts, discounts = counts[trigram_idx], discounts[trigram_idx]
        backoff_mass = total_discount[context_idx] * np.exp(-costs * _LOG_UNIT)
        boost_costs = _quantize_log_cost(1 + (counts - discounts) / backoff_mass)
        order = np.argsort(keys := _pack_pair(context_idx, lasts))
        return _Shard(
            rare, (contexts, context_costs), (keys[order], boost_costs[order])
        )

    def build_shard_chunks(payloads: pa.Table) -> pa.Table:
        return build_shard(payloads).pieces(payloads["shard"][0].as_py())

    return group_by_shard(lower_orders_df).applyInArrow(
        build_shard_chunks, _MODEL_SCHEMA
    )
