"""Read Parquet files with an explicit schema, rejecting any file that is missing a column.

Spark would read a missing column as null. For the flag that marks movements as reported, that would
resend the entire history.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from stockwire.sources import files
from stockwire.sources.schemas import Columns, to_ddl, require_columns

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_MAX_FOOTER_CHECK_FILES = 16
# Per-type sentinels outside the range of real data, so min/max statistics prune all row groups.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807",
    "decimal": "-99999999999999.9999",
    "string": "'\U0010fffd'",
    "date": "DATE '+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01'",
}
# Arbitrary non-null defaults for types that have no usable sentinel.
_PLACEHOLDER_DEFAULTS = {"boolean": "true", "array<string>": "array('')"}


def read_with_schema(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the Parquet files at `path`. Raises `MissingColumnsError` if any file lacks a column."""
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    input_files = df._jdf.inputFiles()
    if len(input_files) <= _MAX_FOOTER_CHECK_FILES:
        check_footers(spark, input_files, columns)
    else:
        validate_file_columns(spark, path, columns, lit(True))
    return df


def validate_file_columns(
    spark: SparkSession, path: str, columns: Columns, partition_filter: Column
) -> None:
    """Raise `MissingColumnsError` if a non-empty file in the selected partitions lacks a column.

    Executors scan every file with defaults for missing columns and report the files in which a
    default appears. For most types, this only requires reading the footer.
    """

    def read_with_defaults(defaults: dict[str, str]) -> DataFrame:
        schema = StructType.fromDDL(to_ddl(columns))
        for name, value in defaults.items():
            schema[name].metadata = {"EXISTS_DEFAULT": value}
        df = spark.read.schema(schema).parquet(path).where(partition_filter)
        return df.withColumn("file", col("_metadata.file_path"))

    base_types = {
        name: data_type.partition("(")[0] for name, data_type in columns.items()
    }
    placeholders = {
        name: _PLACEHOLDER_DEFAULTS[data_type]
        for name, data_type in base_types.items()
        if data_type in _PLACEHOLDER_DEFAULTS
    }
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[data_type]
        for name, data_type in base_types.items()
        if name not in placeholders
    }
    has_sentinel = reduce(
        or_, (expr(f"{name} = {value}") for name, value in sentinels.items())
    )
    candidate_files_df = (
        read_with_defaults(sentinels).where(has_sentinel).select("file")
    )
    if placeholders:
        non_null_counts = [count(name) for name in placeholders]
        filled_counts_df, raw_counts_df = (
            read_with_defaults(defaults).groupBy("file").agg(*non_null_counts)
            for defaults in (placeholders, {})
        )
        candidate_files_df = candidate_files_df.union(
            filled_counts_df.subtract(raw_counts_df).select("file")
        )
    check_footers(
        spark,
        (row.file for row in candidate_files_df.distinct().toLocalIterator()),
        columns,
    )


def check_footers(
    spark: SparkSession, file_uris: Iterable[str], columns: Columns
) -> None:
    """Raise `MissingColumnsError` if any file lacks a column. Intended for a few files only."""
    for uri in file_uris:
        partition_columns = [
            segment.partition("=")[0] for segment in uri.split("/") if "=" in segment
        ]
        require_columns(
            [*files.read_parquet_columns(spark, uri), *partition_columns], columns, uri
        )
