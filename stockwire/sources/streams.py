"""Streaming readers for source tables that arrive as Parquet files in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwire.sources.parquet import check_footers
from stockwire.sources.schemas import SOURCE_TABLES, to_ddl

SOURCE_FILE_COLUMN = "_source_file"


def read_stream(
    spark: SparkSession, table_name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table as a stream with its declared schema plus `SOURCE_FILE_COLUMN`.

    Files are never skipped because of their age.
    """
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[table_name]))
    stream_df = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(folder)
    source_file = col("_metadata.file_path").alias(
        SOURCE_FILE_COLUMN, metadata={"table": table_name}
    )
    return stream_df.select("*", source_file)


def validate_batch(batch_df: DataFrame) -> DataFrame:
    """Raise `MissingColumnsError` if a source file lacks a column; else drop `SOURCE_FILE_COLUMN`.

    Reads at most `files_per_batch` footers. Batches without `SOURCE_FILE_COLUMN` skip validation.
    """
    if SOURCE_FILE_COLUMN not in batch_df.columns:
        return batch_df
    required_columns = SOURCE_TABLES[
        batch_df.schema[SOURCE_FILE_COLUMN].metadata["table"]
    ]
    file_uris = [
        uri for (uri,) in batch_df.select(SOURCE_FILE_COLUMN).distinct().collect()
    ]
    check_footers(batch_df.sparkSession, file_uris, required_columns)
    return batch_df.drop(SOURCE_FILE_COLUMN)
