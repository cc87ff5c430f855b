"""Helpers for selecting and sampling documents and filtering them by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.sieve import bit_mask, word_index


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`, dropping rows with a null id."""
    return texts(docs).where(isnotnull("doc_id"))


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join `docs` to `ids` on `doc_id`. Documents are shuffled only if `ids` is large."""
    return _join_by_id(docs, ids, "semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` to `ids` on `doc_id`. Documents are shuffled only if `ids` is large."""
    return _join_by_id(docs, ids, "anti")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash. Only the sampled hash bucket is shuffled."""
    row_hash = xxhash64(*df.columns)
    num_buckets = max(df.agg(approx_count_distinct(row_hash)).first()[0] // max_rows, 1)
    return (
        df.where(pmod(row_hash, num_buckets) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def _join_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join to a bitmap of `ids`, which keeps millions of sequential ids small enough to broadcast."""
    bitmap = ids.groupBy(word_index("doc_id")).agg(bit_or(bit_mask("doc_id")))
    id_lookup = stage_and_broadcast_if_small(bitmap.toDF("word", "bits"))
    is_bit_set = id_lookup["bits"].bitwiseAND(bit_mask("doc_id")) != 0
    return docs.join(
        id_lookup, (word_index("doc_id") == id_lookup["word"]) & is_bit_set, how
    )
