"""Broadcast join hints guarded by a size check.

Spark overestimates the size of tables derived from joins or aggregations, and would shuffle a large
table to join it with a tiny one. These helpers check the size in storage instead. Above the
threshold they add no hint, leaving a shuffle join whose skew is handled by adaptive execution.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stockwire.operators.staging import estimate_source_bytes, stage

BROADCAST_LIMIT_KEY = "spark.stockwire.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if the source tables that bound its row count are small.

    By default these are the sources of `df` itself, which is valid for filters, aggregations and
    joins on a key. Pass `bounded_by` when `df` has one row per key of a small table, such as a
    total per product code.
    """
    return broadcast(df) if has_small_sources(bounded_by or df) else df


def stage_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but first stage an aggregate of large tables to measure it."""
    return broadcast_if_small(df if has_small_sources(df) else stage(df))


def has_small_sources(df: DataFrame) -> bool:
    """Return whether the sources of `df` fit the broadcast limit; False if the size is unknown."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return estimate_source_bytes(df) <= max_bytes
