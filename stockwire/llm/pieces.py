"""Parse a SentencePiece model file into the lookup tables used for lattice segmentation."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stockwire.llm.word_breaks import SPACE_MARK, WordBreaks

TOKEN_ID_DTYPE = np.dtype(">i4")
# Path entry bit layout: a merge is -(rank, position, 0, 0); a piece is MARKER - (0, position, length, id).
ID_BITS, PLACE_SHIFT, _RANK_SHIFT = 24, 32, 41
MARKER = -(1 << 60)

_SCORE_SCALE = 1 << 32
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Any normalisation rule, or whitespace handling other than adding a leading space, changes this text.
_NORMALIZATION_PROBE = " ﬁ  Ａ\t "


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback that leaves text unnormalised.

    Attributes:
        serialised: The content of the file.
        by_merges: Whether the scores are ranks of BPE merges, not log probabilities.
        pieces: Each longer `piece`, with spaces for its marks, and the lattice `path` of it alone.
        characters, character_ids: The pieces of one character, and their ids.
        surfaces: The bytes that each id decodes to.
        opens_word: Whether each id's piece starts with the space mark.
        byte_ids: The id that stands for each byte.
        breaks: Where texts may be cut.
    """

    serialised: bytes
    by_merges: bool
    pieces: pa.Table
    characters: str
    character_ids: np.ndarray
    surfaces: list[bytes]
    opens_word: np.ndarray
    byte_ids: np.ndarray
    breaks: WordBreaks


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at `path`, or the default model in TOKENIZER_DIR if no path is given."""
    return _parse_model(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
        ).read_bytes()
    )


@lru_cache(4)
def _parse_model(serialised: bytes) -> PieceModel:
    model = SentencePieceProcessor(model_proto=serialised)
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], TOKEN_ID_DTYPE
    )
    normalises_text = model.normalize(
        _NORMALIZATION_PROBE
    ) != f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
    if normalises_text or model.unk_id() in byte_ids:
        raise ValueError(
            "Only models with byte fallback and identity normalisation are supported"
        )
    vocab = [
        model.id_to_piece(token_id).replace(SPACE_MARK, " ")
        for token_id in range(len(model))
    ]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_ids = {
        piece: token_id
        for token_id, piece in enumerate(vocab)
        if not any(check(token_id) for check in special_checks)
    }
    scores = {piece: model.get_score(token_id) for piece, token_id in piece_ids.items()}
    is_bpe = all(score.is_integer() for score in scores.values())
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    paths = {}
    for piece, score in scores.items():
        gain = score - sum(scores.get(char, unknown_score) for char in piece)
        path_score = (
            _compute_bpe_merges(piece, ranks)
            if is_bpe
            else [round(gain * _SCORE_SCALE)]
        )
        if len(piece) > 1 and path_score:
            paths[piece] = [
                *path_score,
                MARKER - (len(piece) << ID_BITS | piece_ids[piece]),
            ]
    characters = "".join(piece for piece in piece_ids if len(piece) == 1)

    decoded = (
        piece if piece in piece_ids else model.decode([token_id])
        for token_id, piece in enumerate(vocab)
    )
    surfaces = [text.encode() for text in decoded]
    for byte, token_id in enumerate(byte_ids):
        surfaces[token_id] = bytes([byte])
    return PieceModel(
        serialised=serialised,
        by_merges=is_bpe,
        pieces=pa.table({"piece": list(paths), "path": list(paths.values())}),
        characters=characters,
        character_ids=np.array(
            [piece_ids[char] for char in characters], TOKEN_ID_DTYPE
        ),
        surfaces=surfaces,
        opens_word=np.array([piece.startswith(" ") for piece in vocab]),
        byte_ids=byte_ids,
        breaks=WordBreaks.of(paths),
    )


def _compute_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that produce `piece`, or None if BPE never produces it."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        pairs = (
            (piece[start:end], start) for start, end in zip(boundaries, boundaries[2:])
        )
        candidates = [(ranks[pair], start) for pair, start in pairs if pair in ranks]
        if not candidates:
            return None
        rank, start = min(candidates)
        merges.append(-(rank << _RANK_SHIFT | start << PLACE_SHIFT))
        del boundaries[boundaries.index(start) + 1]
    return merges
