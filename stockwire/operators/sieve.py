"""Bloom filters that drop most non-matching rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

BLOOM_FILTER_WORDS_KEY = "spark.stockwire.sieveWords"
_DEFAULT_WORDS = 2 * 1024 * 1024


def bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match one of the keys, possibly with some false positives.

    The first column of `keys` must be an integer id. The keys are hashed into a Bloom filter whose
    size in 64-bit words is capped by the `BLOOM_FILTER_WORDS_KEY` setting, so it is broadcast
    regardless of the key count. Adjacent ids share a word, so recent sequential ids take one bit
    each.
    """
    return _join_bloom_filter(df, keys.columns, _build_bitmaps(keys), "semi")


def bloom_filter_complement(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that `bloom_filter` drops, none of which match a key."""
    return _join_bloom_filter(df, keys.columns, _build_bitmaps(keys), "anti")


def bloom_filter_by_bitmaps(
    df: DataFrame, key_cols: list[str], bitmaps: DataFrame
) -> DataFrame:
    """Apply `bloom_filter` with ids already encoded as `word` and `bits` columns.

    The first entry of `key_cols` is the id column.
    """
    return _join_bloom_filter(df, key_cols, bitmaps, "semi")


def word_index(id_col: str) -> Column:
    """Return the index of the 64-bit bitmap word that holds an id."""
    return shiftright(id_col, 6)


def bit_mask(id_col: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return expr(f"shiftleft(1L, int({id_col} & 63))")


def has_bit(bits_col: str, id_col: str) -> Column:
    """Check whether an id's bit is set in its bitmap word."""
    return col(bits_col).bitwiseAND(bit_mask(id_col)) != 0


def _build_bitmaps(keys: DataFrame) -> DataFrame:
    id_col, *scope_cols = keys.columns
    return keys.select(
        word_index(id_col).alias("word"), bit_mask(id_col).alias("bits"), *scope_cols
    )


def _join_bloom_filter(
    df: DataFrame, key_cols: list[str], bitmaps: DataFrame, how: str
) -> DataFrame:
    num_words = int(
        df.sparkSession.conf.get(BLOOM_FILTER_WORDS_KEY, str(_DEFAULT_WORDS))
    )
    id_col, *scope_cols = key_cols
    build_bucket, probe_bucket = (
        pmod(xxhash64(word, *scope_cols), num_words)
        for word in ("word", word_index(id_col))
    )
    filter_df = bitmaps.groupBy(build_bucket.alias("_word")).agg(
        bit_or("bits").alias("_bits")
    )
    # Spark infers this filter only for semi joins. Adding it lets semi and anti joins reuse the
    # same broadcast.
    filter_df = filter_df.where("_bits IS NOT NULL AND _word IS NOT NULL")
    return df.join(
        broadcast(filter_df),
        (probe_bucket == col("_word")) & has_bit("_bits", id_col),
        how,
    )
