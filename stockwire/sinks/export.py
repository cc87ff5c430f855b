"""Sorted, partitioned Parquet exports. Reading a partition's files by name preserves row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from stockwire.operators.numbering import with_row_number_by_range
from stockwire.sources.schemas import Columns, to_ddl

# Spark zero-pads task numbers in file names to five digits; longer ones would sort out of order.
_MAX_TASKS = 100_000


def write_ordered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> None:
    """Write sorted Parquet to `path`, which must not exist. Large partitions span multiple files."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_limit = [_MAX_TASKS] if shuffle_partitions > _MAX_TASKS else []
    sorted_df = df.repartitionByRange(
        *partition_limit, *partition_by, *order_by
    ).sortWithinPartitions(*partition_by, *order_by)
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_by).parquet(
        path
    )


def read_ordered(
    spark: SparkSession, path: str, columns: Columns, partition_by: Sequence[str]
) -> DataFrame:
    """Read an export, adding each row's position within its partition's files as `row_no`."""
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    indexed_df = df.selectExpr(*columns, "_metadata.file_name", "_metadata.row_index")
    return with_row_number_by_range(
        indexed_df, partition_by, "file_name", "row_index", "row_no"
    )
