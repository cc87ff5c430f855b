"""Vectorized word splitting and hashing on UTF-8 bytes."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"
GAP, LETTER, SYMBOL = range(3)

_CHAR_CLASS_TABLE = bytes(
    (
        GAP
        if char in WHITE_SPACE
        else LETTER if char.isalnum() or not char.isascii() else SYMBOL
    )
    for char in map(chr, range(256))
)
_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CACHED_BYTES = 1 << 19
MAX_SLICE_ROWS = 1 << 15


class Texts(NamedTuple):
    """Texts in one contiguous buffer: text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow column, treating nulls as empty strings."""
        _, offsets, data = (
            column := column.fill_null("").cast(pa.large_binary())
        ).buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def kinds(self) -> np.ndarray:
        """Classify each byte as `GAP` (whitespace), `LETTER` (alphanumeric) or `SYMBOL`."""
        char_classes = np.frombuffer(
            bytearray(self.data).translate(_CHAR_CLASS_TABLE), np.uint8
        )
        data = np.frombuffer(self.data + b"\0", np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
        # UTF-8 prefixes of the Latin-1, general and CJK punctuation blocks.
        punctuation = (
            (prefixes >> 8 == 0xC2, 2),
            (np.isin(prefixes, (0xE280, 0xE281, 0xE380)), 3),
        )
        for is_punctuation, width in punctuation:
            char_classes.put(
                lead_offsets[is_punctuation, None] + np.arange(width),
                SYMBOL,
                mode="clip",
            )
        return char_classes

    def runs(self, char_classes: np.ndarray) -> "Words":
        """Split each text into maximal runs of bytes with the same nonzero character class."""
        is_boundary = np.ones(len(char_classes) + 1, bool)
        np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        in_word = char_classes.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        return Words(self.data, starts, ends + 1, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Word i is `data[starts[i]:ends[i]]`, and text t has the words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_counts(
            (lengths[long_word_indices] - 1) >> 3
        )
        word_indices = long_word_indices[word_indices]
        offsets = (chunk_indices + 1) << 3
        masks = _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        tail_chunks = chunks[self.starts[word_indices] + offsets] & masks
        np.add.at(hashes, word_indices, mix64(tail_chunks ^ mix64(offsets)))
        return mix64(hashes + lengths.view(np.uint64))


def split_on_whitespace(column: pa.Array, fold_case: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing A-Z."""
    data, bounds = Texts.of(column)
    in_word = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8) != GAP
    return Texts(data.translate(_LOWERCASE_TABLE) if fold_case else data, bounds).runs(
        in_word
    )


def split_alphanumeric(column: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits."""
    texts = Texts.of(pc.utf8_lower(column))
    return texts.runs(texts.kinds() == LETTER)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive word hashes in O(log width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    ngrams, current_width = hashes, 1
    for bit in f"{width:b}"[1:]:
        ngrams = (
            ngrams[:-current_width] * pow(_HASH_MULTIPLIER, current_width, 1 << 64)
            + ngrams[current_width:]
        )
        current_width *= 2
        if bit == "1":
            ngrams = ngrams[:-1] * _HASH_MULTIPLIER + hashes[current_width:]
            current_width += 1
    return mix64(ngrams + width)


def same_text_mask(text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the `ngram_hashes` results whose words all belong to the same text."""
    end_text_indices = text_indices[width - 1 :]
    return text_indices[: len(end_text_indices)] == end_text_indices


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def index_of(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `keys`, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()


def index_of_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Like `index_of`, but binary-search ascending `keys` to avoid rehashing a large array."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(keys[:-1], values)
    return np.where(keys[indices] == values, indices, -1)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _CACHED_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about `target_bytes` of `text` to bound memory use."""
    min_row_bytes = -(-target_bytes // MAX_SLICE_ROWS)
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), min_row_bytes
        )
        starts = run_starts((np.cumsum(row_bytes) - row_bytes) // target_bytes)
        for start, count in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, count)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
