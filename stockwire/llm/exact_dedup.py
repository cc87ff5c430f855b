"""Exact deduplication by deterministic block labeling.

Uses the Karp-Miller-Rosenberg algorithm (1972). Blocks are sorted and identical blocks get the same
integer label. Adjacent label pairs are then relabeled the same way, level by level, until each
document has one label. Labels are assigned by comparing content, so distinct texts never collide.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwire.llm.documents import among, select_texts_with_id, texts, without
from stockwire.llm.words import WHITE_SPACE
from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.staging import stage, stage_result

_LABELS_PER_PARTITION = 1 << 40
_LABELED_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "last": "int32",
        "place": "int32",
        "name": "int64",
        "rim_value": "binary",
    }
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per `doc_id` with `keep_id` (the group's longest document in code points, ties
    broken by smallest id), `group_size`, `kept`, `text_sha256` (of the text without whitespace) and
    `n_rows` (the number of input rows with that id, which count as one document). Null, empty and
    blank texts form one group. Rows with a null id are excluded. Empty input produces empty output.
    """

    def compute_groups() -> DataFrame:
        labeled_docs = stage(
            _compute_text_stats(docs).join(
                assign_content_ids(docs, block_bytes), "doc_id"
            )
        )
        keep_id = F.min(struct(-col("length"), "doc_id"))["doc_id"].alias("keep_id")
        groups = labeled_docs.groupBy("level", "name").agg(
            keep_id, count("*").alias("group_size")
        )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        return labeled_docs.join(
            stage_and_broadcast_if_small(stage(groups)), ["level", "name"]
        ).select("doc_id", "keep_id", "group_size", is_kept, "text_sha256", "n_rows")

    return stage_result(docs.sparkSession, compute_groups)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Keep one row per `find_exact_duplicates` group, preserving all columns and null-id rows."""
    groups = find_exact_duplicates(docs, block_bytes)
    unique_docs = without(docs, groups.where("NOT kept OR n_rows > 1"))
    duplicate_id_docs = among(docs, groups.where("kept AND n_rows > 1"))
    return unique_docs.union(duplicate_id_docs.dropDuplicates(["doc_id"]))


def assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each `doc_id` a (`level`, `name`) key that is shared if and only if the texts match."""
    values = _split_into_blocks(docs, block_bytes)
    ids_by_level = []
    while True:
        labels = _assign_labels(values)
        level = lit(len(ids_by_level)).alias("level")
        ids_by_level.append(labels.where("last = 0").select("doc_id", level, "name"))
        if (remaining_labels := labels.where("last > 0")).isEmpty():
            return reduce(DataFrame.union, ids_by_level).dropDuplicates(["doc_id"])
        values = _pair_adjacent_labels(remaining_labels)


def _text_without_whitespace() -> Column:
    text = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, col("text"))
    return text.cast("binary")


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    text_stats = struct(
        length("text").alias("length"),
        sha2(_text_without_whitespace(), 256).alias("digest"),
    )
    return (
        texts(docs)
        .select("doc_id", text_stats.alias("measures"))
        .groupBy("doc_id")
        .agg(F.max("measures").alias("measures"), count("*").alias("n_rows"))
        .selectExpr(
            "doc_id", "measures.length", "measures.digest AS text_sha256", "n_rows"
        )
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into `value` blocks indexed by `place` (0 to `last`). Empty text has one block."""
    last_position = expr(
        f"CAST(greatest(length(text) - 1, 0) div {block_bytes:d} AS int)"
    )
    positions = sequence(lit(0), last_position)
    blocks = transform(
        positions,
        lambda position: substring("text", position * block_bytes + 1, block_bytes),
    )
    return (
        select_texts_with_id(docs)
        .withColumn("text", _text_without_whitespace())
        .select(
            "doc_id",
            last_position.alias("last"),
            posexplode(blocks).alias("place", "value"),
        )
    )


def _pair_adjacent_labels(labels: DataFrame) -> DataFrame:
    """Pair adjacent labels into the next level's values. An unpaired final label is used alone."""
    pair_labels = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_positions = (
        shiftright(column, 1).alias(column) for column in ("last", "place")
    )
    value = concat_ws(",", *map(F.hex, pair_labels)).cast("binary")
    return labels.groupBy("doc_id", *parent_positions).agg(value.alias("value"))


def _assign_labels(values: DataFrame) -> DataFrame:
    """Replace each `value` with an integer label in the `name` column.

    The compact `sort_key` only speeds up the sort. Range partitioning also uses the document id to
    avoid skew from frequent values. Each partition assigns labels independently, and labels for
    values that span partitions are then merged.
    """
    sorted_values = (
        values.withColumn("sort_key", F.hash("value"))
        .repartitionByRange("sort_key", "doc_id", "place")
        .sortWithinPartitions("sort_key", "value")
    )
    labeled = stage(
        sorted_values.mapInArrow(_label_partition, from_arrow_schema(_LABELED_SCHEMA))
    )
    canonical_label = (
        F.min("name").over(Window.partitionBy("rim_value")).alias("merged")
    )
    # Safe to broadcast: there are only about two boundary values per shuffle partition.
    label_mapping = broadcast(
        labeled.where("doc_id IS NULL").select("name", canonical_label)
    )
    return (
        labeled.where("doc_id IS NOT NULL")
        .join(label_mapping, "name", "left")
        .select("doc_id", "last", "place", coalesce("merged", "name").alias("name"))
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label a partition's sorted values, then emit boundary values other partitions may share."""
    last_label, last_value, boundary_entries = (
        TaskContext.get().partitionId() * _LABELS_PER_PARTITION,
        None,
        [],
    )
    for batch in batches:
        values, keys = batch["value"], batch["sort_key"].to_numpy()
        is_new_value = np.r_[
            values[0].as_py() != last_value, pc.not_equal(values[1:], values[:-1])
        ]
        labels = last_label + np.cumsum(is_new_value)
        last_label = labels[-1]
        last_value = values[-1].as_py()
        boundary_keys = (
            boundary_entries[0]["key"] if boundary_entries else keys[0],
            keys[-1],
        )
        boundary_entries = [
            entry for entry in boundary_entries if entry["key"] in boundary_keys
        ] + [
            {"key": keys[idx], "name": labels[idx], "rim_value": values[idx].as_py()}
            for idx in np.flatnonzero(is_new_value & np.isin(keys, boundary_keys))
        ]
        position_cols = batch.select(["doc_id", "last", "place"]).columns
        yield pa.record_batch(
            [*position_cols, labels, pa.nulls(len(batch), pa.binary())],
            schema=_LABELED_SCHEMA,
        )
    yield pa.RecordBatch.from_pylist(boundary_entries, _LABELED_SCHEMA)
