"""Optimal subword segmentation using native DataFrame operations.

Each word's substrings are joined to the piece table. The matches form the edges of the word's
lattice, and a higher-order aggregate runs the Viterbi algorithm over them.

A path is encoded as one integer array: its score, followed by a marker for each multi-character
piece. The lexicographically greatest array is the best path. For a unigram model, the score is the
log-probability gain of these pieces over single characters. For a BPE model, it is the list of all
merges within them, in priority order. BPE always applies the highest-priority merge available, so
the best path matches its segmentation exactly.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    expr,
    flatten,
    greatest,
    instr,
    lit,
    lpad,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from stockwire.llm.pieces import (
    ID_BITS,
    MARKER,
    PLACE_SHIFT,
    TOKEN_ID_DTYPE,
    PieceModel,
)

_SUFFIX_LENGTH = 4


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column of packed token ids. Each `word` must be distinct and non-empty.

    If the input is already partitioned by `word`, neither the words nor their edges are shuffled.
    """
    # Safe to broadcast: the size of both tables is bounded by the model file.
    tables = (model.pieces, _index_lengths_by_suffix(model.pieces["piece"]))
    pieces_df, lengths_df = (
        broadcast(words_df.sparkSession.createDataFrame(table)) for table in tables
    )
    position = expr(f"shiftleft(bigint(end - length), {PLACE_SHIFT}) AS place")
    edge = struct("end", (col("length") - 1).alias("back"), position, "path")
    extend_path = _add_merges if model.by_merges else _add_score
    return (
        words_df.withColumn(
            "end", expr("explode(sequence(2, greatest(length(word), 2)))")
        )
        .withColumn("ending", expr(f"right(left(word, end), {_SUFFIX_LENGTH})"))
        .join(lengths_df, "ending", "left")
        .withColumn(
            "length", explode(coalesce("lengths", lit(list(range(2, _SUFFIX_LENGTH)))))
        )
        .where("length <= end")
        .withColumn("piece", expr("substring(word, end - length + 1, length)"))
        .join(pieces_df, "piece", "left")
        .where("path IS NOT NULL OR length = 2")
        # Build the edge in a generator to use codegen; inside the aggregate it would be interpreted.
        .select(*words_df.columns, explode(array(edge)).alias("edge"))
        .groupBy(*words_df.columns)
        .agg(_viterbi(sort_array(collect_list("edge")), extend_path).alias("path"))
        .select(*words_df.columns, _packed_ids(col("path"), model).alias("ids"))
    )


def _index_lengths_by_suffix(pieces: pa.ChunkedArray) -> pa.Table:
    """Map each suffix (`ending`) to candidate `lengths`. Unlisted suffixes only match short pieces."""
    lengths_by_suffix = defaultdict(lambda: set(range(2, _SUFFIX_LENGTH)))
    for piece in pieces.to_pylist():
        if len(piece) >= _SUFFIX_LENGTH:
            lengths_by_suffix[piece[-_SUFFIX_LENGTH:]].add(len(piece))
    sorted_lengths = pa.array(
        map(sorted, lengths_by_suffix.values()), pa.list_(pa.int32())
    )
    return pa.table(
        {
            "ending": pa.array(list(lengths_by_suffix), pa.string()),
            "lengths": sorted_lengths,
        }
    )


def _viterbi(edges: Column, extend_path: Callable[[Column, Column], Column]) -> Column:
    """Return the best path through `edges`, which must be sorted by end position and length.

    The state holds the `best` path to the current position and the best paths to all `earlier`
    positions, most recent first. Every position has a two-character edge, even if no piece matches
    it, which initialises that position's path. Longer edges may then improve on it.
    """

    def make_state(best: Column, earlier: Column) -> Column:
        return struct(best.alias("best"), earlier.alias("earlier"))

    def relax_edge(state: Column, edge: Column) -> Column:
        best, earlier = state["best"], state["earlier"]
        bigram_path = when(edge["path"].isNotNull(), extend_path(earlier[0], edge))
        advanced_state = make_state(
            greatest(best, bigram_path), array_prepend(earlier, best)
        )
        relaxed_state = make_state(
            greatest(best, extend_path(earlier[edge["back"]], edge)), earlier
        )
        return when(edge["back"] == 1, advanced_state).otherwise(relaxed_state)

    empty_path = array(lit(0).cast("long"))
    return aggregate(edges, make_state(empty_path, array(empty_path)), relax_edge)[
        "best"
    ]


def _add_merges(path: Column, edge: Column) -> Column:
    offset_entries = transform(edge["path"], lambda entry: entry - edge["place"])
    return sort_array(flatten(array(path, offset_entries)), asc=False)


def _add_score(path: Column, edge: Column) -> Column:
    markers = array_append(
        F.slice(path, 2, size(path)), edge["path"][1] - edge["place"]
    )
    return array_prepend(markers, path[0] + edge["path"][0])


def _packed_ids(path: Column, model: PieceModel) -> Column:
    """Return the packed token ids of a path's marked pieces and the characters between them."""

    def make_state(ids: Column, end_position: Column) -> Column:
        return struct(ids.alias("ids"), end_position.cast("int").alias("reached"))

    def fill_gap(acc: Column, position: Column) -> Column:
        gap_chars = split(
            substring("word", acc["reached"] + 1, position - acc["reached"]), ""
        )
        filled_ids = aggregate(
            gap_chars,
            acc["ids"],
            lambda ids, char: concat(ids, _encode_char(char, model)),
        )
        return when(position == acc["reached"], acc["ids"]).otherwise(filled_ids)

    def append_piece(acc: Column, marker: Column) -> Column:
        position = shiftright(MARKER - marker, PLACE_SHIFT)
        length = shiftright(MARKER - marker, ID_BITS) % (1 << PLACE_SHIFT - ID_BITS)
        hex_id = lpad(
            F.hex((MARKER - marker) % (1 << ID_BITS)), 2 * TOKEN_ID_DTYPE.itemsize, "0"
        )
        return make_state(
            concat(fill_gap(acc, position), unhex(hex_id)), position + length
        )

    markers = F.filter(path, lambda entry: entry <= MARKER)
    initial_state = make_state(lit(b""), lit(0))
    return aggregate(
        markers,
        initial_state,
        append_piece,
        lambda acc: fill_gap(acc, F.length("word")),
    )


def _encode_char(char: Column, model: PieceModel) -> Column:
    """Return a character's packed token id, using byte fallback if it is out of vocabulary."""

    def lookup_id(ids: np.ndarray, index: Column) -> Column:
        return substring(lit(ids.tobytes()), index * ids.itemsize + 1, ids.itemsize)

    byte_values = (conv(substring(F.hex(char), 2 * i + 1, 2), 16, 10) for i in range(4))
    fallback_ids = (
        coalesce(lookup_id(model.byte_ids, value.cast("int")), lit(b""))
        for value in byte_values
    )
    char_index = instr(lit(model.characters), char) - 1
    return when(char_index >= 0, lookup_id(model.character_ids, char_index)).otherwise(
        concat(*fallback_ids)
    )
