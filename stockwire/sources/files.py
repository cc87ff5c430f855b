"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly inside a folder that match a glob; empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def read_parquet_columns(spark: SparkSession, address: str) -> list[str]:
    """Read the column names from the footer of the Parquet file at the given URI."""
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(address)
    )
    input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
    input_file = input_file_cls.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder that is deleted on application exit. The path must not already exist.

    Returns a cleanup function that deletes it earlier.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
