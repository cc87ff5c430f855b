"""Split texts into *words* at positions that no tokenizer piece can span.

Segmenting each word independently then gives the optimal segmentation of the whole text.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockwire.llm.words import Texts, index_of_sorted

SPACE_MARK = "▁"

_NEVER, _IN_CONTEXT, _ALWAYS = range(3)
# Masks over the four bytes around a split point, for a piece that ends with the middle byte pair,
# starts with it, or extends past it on both sides.
_ENDS = 0xFFFFFF00
_STARTS = 0x00FFFFFF
_GOES_ON = 0xFFFFFFFF
_CONTEXT_BITS = 19


class WordBreaks(NamedTuple):
    """Lookup tables of the byte pairs a piece can span and the hashed contexts in which it can.

    Hash collisions are harmless: they only make a word longer than necessary.
    """

    joins: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[str]) -> "WordBreaks":
        """Build the lookup tables from tokenizer pieces. Multi-byte characters are never split."""
        joins = np.full((256, 256), _NEVER, np.uint8)
        contexts = [0]
        for piece in sorted(map(str.encode, pieces), key=len, reverse=True):
            for i, pair in enumerate(pairwise(piece)):
                joins[pair] = _ALWAYS if len(piece) == 2 else _IN_CONTEXT
                contexts.append(int.from_bytes((b"\0%b\0" % piece)[i : i + 4], "big"))
        joins[:, 0x80:0xC0] = _ALWAYS
        hash_counts = np.bincount(
            _hash_contexts(np.array(contexts, np.uint32)), minlength=1 << _CONTEXT_BITS
        )
        return cls(joins.ravel(), hash_counts > 0)

    def split(self, column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded words.

        Return the distinct words, the dictionary index of each occurrence, and each text's offset
        into those indices.
        """
        texts = (
            (raw or b"").decode(errors="replace")
            for raw in column.cast("binary").to_pylist()
        )
        normalized = [text and f" {text}".replace(SPACE_MARK, " ") for text in texts]
        data, bounds = Texts.of(pa.array(normalized, pa.string()))
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = self._breaks(data, bounds)
        splits[bounds] = True
        splits = np.flatnonzero(splits).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(splits, bounds),
        )

    def _breaks(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that can be split.

        Contexts never cross text boundaries, so a text's splits do not depend on row order.
        """
        num_pairs = max(len(data) - 1, 0)
        joins = self.joins[np.ndarray(num_pairs, ">u2", data, strides=(1,))]
        breaks = joins == _NEVER
        ambiguous = np.flatnonzero(joins == _IN_CONTEXT)
        contexts = np.ndarray(num_pairs, ">u4", b"\0%b\0" % data, strides=(1,))[
            ambiguous
        ].astype(np.uint32)
        for boundary_pairs, boundary_mask in ((bounds, _STARTS), (bounds - 2, _ENDS)):
            indices = index_of_sorted(ambiguous, boundary_pairs)
            contexts[indices[indices >= 0]] &= boundary_mask
        spanned = [
            self.contexts[_hash_contexts(contexts & mask)]
            for mask in (_ENDS, _STARTS, _GOES_ON)
        ]
        breaks[ambiguous] = ~np.logical_or.reduce(spanned)
        return breaks


def _hash_contexts(contexts: np.ndarray) -> np.ndarray:
    return contexts * np.uint32(0x9E3779B1) >> 32 - _CONTEXT_BITS
