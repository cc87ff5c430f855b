"""Detect benchmark contamination in documents.

Candidates are found by prefix filtering: any passage that meets the similarity threshold contains
one of the item's rarest shingles (its anchors). Every item-length window containing an anchor is
verified by weighted Jaccard similarity over shingles, so there are no false negatives. The corpus
is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    log,
    map_from_entries,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwire.llm.documents import select_texts_with_id, sanitize_text, without
from stockwire.llm.words import (
    expand_counts,
    ngram_hashes,
    split_alphanumeric,
    split_text_batches,
    same_text_mask,
)
from stockwire.operators.lookups import broadcast_if_small, stage_and_broadcast_if_small
from stockwire.operators.staging import stage, stage_result

_FILTER_SIZE = 1 << 20
# Relax similarity bounds by this much so floating-point rounding cannot cause false negatives.
_ROUNDING_TOLERANCE = 1e-6
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "start": "int64",
        "end": "int64",
        "similarity": "f8",
    }
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching passages to benchmark items.

    Attributes:
        shingle_words: Number of words per shingle. A shorter item forms a single shingle.
        similarity: Minimum weighted Jaccard similarity. Shingles that occur in more items get
            lower weights, so shared boilerplate contributes little.
        block_words: Approximate number of benchmark words per broadcast. A larger benchmark
            requires multiple corpus scans but produces the same result.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    block_words: int = 500_000


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best passage and its `similarity` for each matching document and benchmark item.

    `benchmark` has columns `item_id` and `text`. Matching ignores case, punctuation and whitespace;
    `start` and `end` (exclusive) are 0-based word offsets after normalization. A passage has the
    item's length, or covers the whole document if that is shorter. Texts with no words never match.
    Duplicate rows count once. Documents with a null id are skipped; items with a null id are not.
    """
    spark = docs.sparkSession

    def compute_matches() -> DataFrame:
        items = _build_weighted_items(benchmark, config.shingle_words)
        num_blocks = (
            items.agg(F.sum(size("words"))).first()[0] or 0
        ) // config.block_words + 1
        block_matches = []
        for block_idx in range(num_blocks):
            block_items = items.where(pmod("entry", num_blocks) == block_idx)
            broadcast_items = spark.sparkContext.broadcast(block_items.toArrow())
            block_matches.append(
                stage(
                    _find_benchmark_matches(
                        select_texts_with_id(docs), broadcast_items, config
                    )
                )
            )
            broadcast_items.destroy()
        best_match = F.max(struct("similarity", -col("start"), "start", "end")).alias(
            "best"
        )
        passages = (
            reduce(DataFrame.union, block_matches)
            .groupBy("doc_id", "item_id")
            .agg(best_match)
        )
        return passages.select(
            "doc_id", "item_id", "best.start", "best.end", "best.similarity"
        )

    return stage_result(spark, compute_matches)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Summarize `leaks` per input row: `doc_id`, `contaminated`, `n_items` and max `similarity`."""
    matches_by_doc = leaks(docs, benchmark, config).groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        docs.select("doc_id")
        .join(broadcast_if_small(matches_by_doc), "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all columns."""
    return without(docs, leaks(docs, benchmark, config))


def _build_weighted_items(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each item's hashed `words` and shingle `weights` (1 if unique to that item)."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_alphanumeric(batch["text"])
            item_hashes = np.split(words.hashes(), words.bounds[1:-1])
            shingles = [
                np.unique(_hash_shingles(word_hashes, shingle_size))
                for word_hashes in item_hashes
            ]
            list_arrays = (
                pa.array([row.view(np.int64) for row in rows])
                for rows in (item_hashes, shingles)
            )
            yield pa.record_batch(
                [batch["item_id"], *list_arrays], ["item_id", "words", "shingles"]
            )

    items = stage(
        benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(
            tokenize_batches, "item_id long, words array<long>, shingles array<long>"
        )
        .where("size(words) > 0")
        .distinct()
        .withColumn("entry", xxhash64("item_id", "words"))
    )
    shingles = items.select("entry", explode("shingles").alias("shingle"))
    shingle_weights = shingles.groupBy("shingle").agg(
        (1 / (1 + log(count("*")))).alias("weight")
    )
    item_weights = (
        shingles.join(stage_and_broadcast_if_small(shingle_weights), "shingle")
        .groupBy("entry")
        .agg(
            map_from_entries(collect_list(struct("shingle", "weight"))).alias("weights")
        )
    )
    return stage(items.drop("shingles").join(item_weights, "entry"))


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    return ngram_hashes(word_hashes, max(min(shingle_size, len(word_hashes)), 1)).view(
        np.int64
    )


def _find_benchmark_matches(
    docs: DataFrame, broadcast_items, config: ContaminationConfig
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(broadcast_items.value, config)
        for batch in split_text_batches(batches):
            yield pa.RecordBatch.from_pylist(list(index.leaks(batch)), _LEAKS_SCHEMA)

    return docs.mapInArrow(search_partition, from_arrow_schema(_LEAKS_SCHEMA))


class _ItemIndex:
    """Inverted index from anchors to the items in one benchmark block, grouped by shingle size."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self._ids = items["item_id"].to_pylist()
        self._rule = config
        self._sizes = [len(words) for words in items["words"]]
        self._weights = [dict(weights.as_py()) for weights in items["weights"]]
        entries_by_size = defaultdict(list)
        for item_idx, (num_words, weights) in enumerate(
            zip(self._sizes, self._weights)
        ):
            anchors = _select_anchors(weights, config.similarity)
            entries_by_size[min(num_words, config.shingle_words)] += [
                (anchor, item_idx) for anchor in anchors
            ]
        self._indexes = {}
        for shingle_size, entries in entries_by_size.items():
            anchors, item_indices = (
                np.array(sorted(entries), np.int64).reshape(-1, 2).T.copy()
            )
            anchor_filter = np.zeros(_FILTER_SIZE, bool)
            anchor_filter[anchors & _FILTER_SIZE - 1] = True
            self._indexes[shingle_size] = anchor_filter, anchors, item_indices

    def leaks(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the passages in a batch of documents that meet the similarity threshold."""
        words = split_alphanumeric(batch["text"])
        word_hashes = words.hashes()
        for (doc_idx, item_idx), positions in self._candidates(
            word_hashes, words.owners()
        ).items():
            doc_hashes = word_hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            window_size = min(self._sizes[item_idx], len(doc_hashes))
            positions = positions - words.bounds[doc_idx]
            for cluster in np.split(
                positions, np.flatnonzero(np.diff(positions) > window_size) + 1
            ):
                offset = max(cluster[0] - window_size + 1, 0)
                score, start = self._best_window(
                    doc_hashes[offset : cluster[-1] + window_size],
                    window_size,
                    item_idx,
                )
                if score >= self._rule.similarity:
                    ids = (batch["doc_id"][doc_idx].as_py(), self._ids[item_idx])
                    start = offset + start
                    yield dict(
                        zip(
                            _LEAKS_SCHEMA.names,
                            (*ids, start, start + window_size, score),
                        )
                    )

    def _candidates(
        self, word_hashes: np.ndarray, doc_indices: np.ndarray
    ) -> dict[tuple, list[int]]:
        """Return the anchor positions for each (document, item) pair, in ascending order."""
        candidates = defaultdict(list)
        for shingle_size, (
            anchor_filter,
            anchors,
            item_indices,
        ) in self._indexes.items():
            shingles = ngram_hashes(word_hashes, shingle_size).view(np.int64)
            candidate_mask = anchor_filter[
                shingles & _FILTER_SIZE - 1
            ] & same_text_mask(doc_indices, shingle_size)
            positions = np.flatnonzero(candidate_mask)
            starts = np.searchsorted(anchors, shingles[positions])
            hits, offsets = expand_counts(
                np.searchsorted(anchors, shingles[positions], "right") - starts
            )
            for position, item_idx in zip(
                positions[hits], item_indices[starts[hits] + offsets]
            ):
                candidates[doc_indices[position], item_idx].append(position)
        return candidates

    def _best_window(
        self, word_hashes: np.ndarray, window_size: int, item_idx: int
    ) -> tuple[float, int]:
        """Return the similarity and start of the best window, breaking ties by earliest start.

        Windows with too little matching weight to reach the threshold are pruned.
        """
        weights = self._weights[item_idx]
        shingles = _hash_shingles(
            word_hashes, min(self._rule.shingle_words, window_size)
        ).tolist()
        shingles_per_window = window_size - len(word_hashes) + len(shingles)
        total_weight = fsum(weights.values())
        # Duplicate shingles are counted on every occurrence, so these sums are upper bounds.
        prefix_sums = np.cumsum([0, *(weights.get(shingle, 0) for shingle in shingles)])
        candidate_mask = prefix_sums[shingles_per_window:] - prefix_sums[
            :-shingles_per_window
        ] >= total_weight * (self._rule.similarity - _ROUNDING_TOLERANCE)
        scored_windows = []
        for start in np.flatnonzero(candidate_mask):
            window_shingles = set(shingles[start : start + shingles_per_window])
            intersection = window_shingles & weights.keys()
            num_unmatched = len(window_shingles) - len(intersection)
            scored_windows.append(
                (
                    fsum(map(weights.get, intersection))
                    / (total_weight + num_unmatched),
                    start,
                )
            )
        return max(scored_windows, key=lambda window: window[0], default=(0.0, 0))


def _select_anchors(weights: dict[int, float], threshold: float) -> Iterator[int]:
    """Yield shingles by descending weight until the rest cannot reach the similarity threshold."""
    remaining_weight = total_weight = fsum(weights.values())
    for shingle in sorted(weights, key=lambda shingle: (-weights[shingle], shingle)):
        if remaining_weight < total_weight * (threshold - _ROUNDING_TOLERANCE):
            return
        yield shingle
        remaining_weight -= weights[shingle]
