"""Gapless row numbers within a few very large groups, such as tenants.

A window would sort each group in a single task. Range partitioning distributes the sort instead:
each task numbers its own range of rows, and only the range sizes are summed per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.staging import stage


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number, partitioned by non-null `keys` and sorted by `order_by`."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    return with_row_number_by_range(
        stage(indexed_df), keys, "_range", "_position", output_col
    )


def with_row_number_by_range(
    df: DataFrame,
    keys: Sequence[str],
    range_col: str,
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Number rows that are already partitioned into ordered ranges, such as files.

    `range_col` orders the ranges, and `position_col` must be consecutive within each group and
    range. Both columns are replaced by `output_col`.
    """
    sizes_df = df.groupBy(*keys, range_col).agg(
        count("*").alias("_size"), F.max(position_col).alias("_last")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*keys).orderBy(range_col))
    offsets_df = sizes_df.select(
        *keys, range_col, (last_row_number - col("_last")).alias("_shift")
    )
    return (
        df.join(stage_and_broadcast_if_small(offsets_df), [*keys, range_col])
        .withColumn(output_col, col(position_col) + col("_shift"))
        .drop(range_col, position_col, "_shift")
    )


def get_block_number(row_number_col: str, block_size: int) -> Column:
    """Map a row number to its block of `block_size` consecutive rows. Both numbers are 1-based."""
    return expr(f"({row_number_col} - 1) div {block_size:d} + 1")
