"""Substring deduplication across documents using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum-hash n-gram in each window of
words as its *anchor*, so identical windows have identical anchors. Each occurrence of an anchor is
joined only with the first occurrence, and the match is extended in both directions word by word.

Two later documents may share a window that the first occurrence lacks. A second pass therefore
uses the unmatched windows themselves as anchors, so no duplicate window is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from stockwire.llm.documents import select_texts_with_id, sanitize_text
from stockwire.llm.words import (
    ngram_hashes,
    run_starts,
    split_on_whitespace,
    split_text_batches,
    same_text_mask,
)
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.staging import stage, stage_result

# Extend matches within chunks to avoid copying a long text in full to every document it matches.
_CHUNK_WORDS = 512
_MATCH_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "shift": pa.int32()})
_EXTENDED_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "matches": pa.list_(_MATCH_TYPE),
        "open_windows": pa.list_(
            pa.struct({"anchor": pa.int64(), "place": pa.int32()})
        ),
    }
)
_DEDUPED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def find_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find spans of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Each row means that words `start` to
    `end` (zero-based, end-exclusive) of `doc_id` occur at `source_start` in `source_id`. The rows
    cover every duplicate window, but report only one source for each. Repetition within a document
    does not count, so neither do duplicate rows. Rows with a null id are ignored.
    """

    def compute_spans() -> DataFrame:
        texts = select_texts_with_id(docs)
        extended = stage(
            _extend_seeds(
                _find_seeds(stage(_select_anchors(texts, min_words))), texts, min_words
            )
        )
        windows = extended.select("doc_id", inline("open_windows"))
        windows = windows.withColumns({"lead": lit(0), "windows": lit(1)})
        return _merge_adjacent_matches(
            extended.union(_extend_seeds(_find_seeds(windows), texts, min_words))
        )

    return stage_result(docs.sparkSession, compute_spans)


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from every row.

    Returns `doc_id`, the remaining words joined by single spaces as `text`, the original `n_words`
    and `n_removed`. Null or blank text has zero words, and empty input gives empty output.
    """

    @arrow_udf(from_arrow_schema(pa.schema(_DEDUPED_TEXT_TYPE)))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        deduped = []
        for text, doc_spans in zip(texts, spans.to_pylist()):
            words = text.as_py().split()
            kept_words = []
            cursor = 0
            for start, end in sorted(doc_spans or []):
                kept_words += words[cursor:start]
                cursor = max(cursor, end)
            kept_words += words[cursor:]
            deduped.append(
                (b" ".join(kept_words), len(words), len(words) - len(kept_words))
            )
        return pa.array(deduped, _DEDUPED_TEXT_TYPE)

    spans = collect_list(array("start", "end")).alias("spans")
    return (
        docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
        .join(
            broadcast_if_small(
                find_duplicate_spans(docs, min_words).groupBy("doc_id").agg(spans)
            ),
            "doc_id",
            "left",
        )
        .select("doc_id", remove_spans("text", "spans").alias("rest"))
        .select("doc_id", "rest.*")
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum hash, by its upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32).astype(np.int64)


def _select_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Select anchors by winnowing, returning each `anchor` hash and its word offset (`place`).

    `windows` counts the consecutive windows that selected the anchor. The first of them starts
    `lead` words before it.
    """
    ngram_size = (min_words + 1) // 2

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_on_whitespace(batch["text"])
            ngrams = ngram_hashes(words.hashes(), ngram_size)
            text_idx = words.owners()
            window_starts = np.flatnonzero(same_text_mask(text_idx, min_words))
            selected = winnow(ngrams, min_words - ngram_size + 1)[window_starts]
            first_windows = run_starts(selected)
            positions = selected[first_windows]
            yield pa.record_batch(
                {
                    "anchor": ngrams[positions].view(np.int64),
                    "doc_id": batch["doc_id"].take(text_idx[positions]),
                    "place": (positions - words.bounds[text_idx[positions]]).astype(
                        np.int32
                    ),
                    "lead": (positions - window_starts[first_windows]).astype(np.int32),
                    "windows": np.diff(first_windows, append=len(window_starts)).astype(
                        np.int32
                    ),
                }
            )

    return texts.mapInArrow(
        winnow_batches, "anchor long, doc_id long, place int, lead int, windows int"
    )


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Collect `seeds` per chunk pair: anchors in a chunk that first occur in the source chunk."""
    has_other_occurrences = (count("*") > 2).alias("has_rivals")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.max("doc_id").alias("last"),
            has_other_occurrences,
        )
        .where("source_id < last")
        .drop("last")
    )
    occurrences = stage(
        anchors.join(broadcast_if_small(stage(shared_anchors)), "anchor")
    )
    first_occurrences = occurrences.where("doc_id = source_id").groupBy("anchor")
    first_occurrences = stage(
        first_occurrences.agg(F.min("place").alias("source_place"))
    )
    seed = struct("place", "source_place", "lead", "windows", "has_rivals")
    return stage(
        occurrences.join(broadcast_if_small(first_occurrences), "anchor")
        .where("doc_id > source_id OR place > source_place")
        .withColumn("chunk", expr(f"place div {_CHUNK_WORDS}"))
        .withColumn("source_chunk", expr(f"source_place div {_CHUNK_WORDS}"))
        .groupBy("doc_id", "chunk", "source_id", "source_chunk")
        .agg(sort_array(collect_set(seed)).alias("seeds"))
    )


def _extract_chunks(seeds: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Extract the `words` of each chunk that has seeds, plus `margin` words on both sides."""

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            chunks = []
            for doc_id, text, chunk_ids in zip(*batch.to_pydict().values()):
                words = text.encode().split()
                for chunk in chunk_ids:
                    chunk_words = words[
                        _chunk_start(chunk, margin) : (chunk + 1) * _CHUNK_WORDS
                        + margin
                    ]
                    chunks.append(
                        {
                            "doc_id": doc_id,
                            "chunk": chunk,
                            "words": b" ".join(chunk_words),
                        }
                    )
            yield pa.RecordBatch.from_pylist(chunks)

    seed_chunks = seeds.select("doc_id", "chunk").union(
        seeds.select("source_id", "source_chunk")
    )
    seed_chunks = stage(
        seed_chunks.groupBy("doc_id").agg(collect_set("chunk").alias("wanted"))
    )
    chunks = texts.join(broadcast_if_small(seed_chunks), "doc_id")
    chunks = chunks.mapInArrow(slice_texts, "doc_id long, chunk long, words binary")
    return stage(chunks.dropDuplicates(["doc_id", "chunk"]))


def _chunk_start(chunk: int, margin: int) -> int:
    return max(chunk * _CHUNK_WORDS - margin, 0)


def _extend_seeds(seeds: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pairs = [_extend_chunk_pair(pair, min_words) for pair in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(pairs, _EXTENDED_MATCHES_SCHEMA)

    chunks = _extract_chunks(seeds, texts, min_words)
    return (
        seeds.join(chunks.toDF("doc_id", "chunk", "text"), ["doc_id", "chunk"])
        .join(
            chunks.toDF("source_id", "source_chunk", "source"),
            ["source_id", "source_chunk"],
        )
        .mapInArrow(extend_batches, from_arrow_schema(_EXTENDED_MATCHES_SCHEMA))
    )


def _extend_chunk_pair(pair: dict, min_words: int) -> dict:
    """Extend a chunk pair's seeds into matches and collect unmatched windows for a second pass."""
    words = pair["text"].split()
    source_words = pair["source"].split()
    base, source_base = (
        _chunk_start(pair[key], min_words) for key in ("chunk", "source_chunk")
    )
    matches = []
    covered = set()
    recheck_windows = set()
    for seed in pair["seeds"]:
        start = end = seed["place"] - base
        windows = range(start - seed["lead"], start - seed["lead"] + seed["windows"])
        if seed["has_rivals"]:
            recheck_windows.update(windows)
        if pair["doc_id"] == pair["source_id"] or covered.issuperset(windows):
            continue
        shift = seed["source_place"] - source_base - start
        overlap = range(max(0, -shift), min(len(words), len(source_words) - shift))
        while (
            start - 1 in overlap and words[start - 1] == source_words[start - 1 + shift]
        ):
            start -= 1
        while end in overlap and words[end] == source_words[end + shift]:
            end += 1
        if end - start >= min_words and not covered.issuperset(
            range(start, end - min_words + 1)
        ):
            matches.append((base + start, base + end, shift + source_base - base))
            covered.update(range(start, end - min_words + 1))
    unmatched_windows = [
        (
            xxh3_64_intdigest(b" ".join(words[start : start + min_words])) - (1 << 63),
            base + start,
        )
        for start in sorted(recheck_windows - covered)
    ]
    return pair | {"matches": matches, "open_windows": unmatched_windows}


def _merge_adjacent_matches(extended: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches across chunks into maximal duplicate spans."""
    alignment_keys = ("doc_id", "source_id", "shift")
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        extended.select("doc_id", "source_id", inline("matches"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("repeat", count_if("after_gap").over(window_spec))
        .groupBy(*alignment_keys, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id", "start", "end", "source_id", "start + shift AS source_start"
        )
    )
