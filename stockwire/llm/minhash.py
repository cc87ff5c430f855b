"""Shingle sets and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang (2012) and Shrivastava (2017). Each shingle is hashed once, regardless of
signature length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwire.llm.words import (
    mix64,
    ngram_hashes,
    run_starts,
    split_on_whitespace,
    split_text_batches,
    same_text_mask,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased word n-grams. A text with too few words is one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's `shingle_set` and return (row indices, 64-bit hashes), sorted by both."""
    row_indices, hashes = _hash_all_shingles(texts, shingle_size)
    order = np.argsort(hashes)
    order = order[
        np.argsort(
            row_indices[order].astype(np.min_scalar_type(len(texts))), kind="stable"
        )
    ]
    order = order[run_starts(row_indices[order], hashes[order])]
    return row_indices[order], hashes[order]


def min_shingle_hashes(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the minimum hash of each text's `shingle_set`, i.e. a single-bin MinHash signature."""
    min_hashes = np.full(len(texts), _EMPTY_BIN)
    np.minimum.at(min_hashes, *_hash_all_shingles(texts, shingle_size))
    return min_hashes


def compute_signatures(
    row_indices: np.ndarray, hashes: np.ndarray, num_sets: int, num_bins: int
) -> np.ndarray:
    """Compute the signatures of `num_sets` shingle sets by taking the minimum hash in each bin.

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same
    for all sets. Two sets therefore match in any bin with probability equal to their similarity.
    """
    signatures = np.full(num_sets * num_bins, _EMPTY_BIN)
    np.minimum.at(
        signatures,
        row_indices * num_bins + ((hashes >> 32) * num_bins >> 32).view(np.int64),
        hashes,
    )
    signatures = signatures.reshape(num_sets, num_bins)
    is_filled = signatures != _EMPTY_BIN
    row_indices, empty_bins = np.nonzero(
        ~is_filled & is_filled.any(axis=1, keepdims=True)
    )
    probe_seeds = np.arange(num_bins)
    while len(row_indices):
        probe_seeds += num_bins
        source_bins = (mix64(probe_seeds) % num_bins)[empty_bins]
        found = is_filled[row_indices, source_bins]
        signatures[row_indices[found], empty_bins[found]] = signatures[
            row_indices[found], source_bins[found]
        ]
        row_indices = row_indices[~found]
        empty_bins = empty_bins[~found]
    return signatures


def compute_sketches(
    docs_df: DataFrame, shingle_size: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, 128-bit shingle set hash (`set_key`) and LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            num_docs = len(batch)
            row_indices, hashes = hash_shingles(batch["text"], shingle_size)
            signatures = compute_signatures(
                row_indices, hashes, num_docs, num_bands * rows_per_band
            )
            signatures = mix64(signatures + mix64(np.arange(num_bands * rows_per_band)))
            buckets = signatures.reshape(-1, rows_per_band).sum(axis=1).view(np.int64)
            set_keys = np.zeros((num_docs, 2), np.uint64)
            np.add.at(set_keys[:, 0], row_indices, hashes)
            np.add.at(set_keys[:, 1], row_indices, mix64(hashes))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.bincount(row_indices, minlength=num_docs),
                    "set_key": pa.array(map(bytes, set_keys), pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(num_docs + 1) * num_bands, buckets
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
    return docs_df.mapInArrow(sketch_batches, schema)


def _hash_all_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts, fold_case=True)
    word_hashes = words.hashes()
    text_indices = words.owners()
    word_counts = np.diff(words.bounds)
    is_valid = same_text_mask(text_indices, shingle_size)
    row_indices = [text_indices[shingle_size - 1 :][is_valid]]
    hashes = [ngram_hashes(word_hashes, shingle_size)[is_valid]]
    for num_words in np.unique(
        word_counts[(word_counts > 0) & (word_counts < shingle_size)]
    ).tolist():
        row_indices.append(np.flatnonzero(word_counts == num_words))
        hashes.append(
            ngram_hashes(
                word_hashes[word_counts[text_indices] == num_words], num_words
            )[::num_words]
        )
    return np.concatenate(row_indices), np.concatenate(hashes)
