"""Staging of intermediate results in shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stockwire.session import override_conf
from stockwire.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this, Spark keeps shuffle files until the driver runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
# Matches Spark's default estimate of the cost of opening a file, in bytes read.
_TARGET_FILE_BYTES = 4 << 20
# An extra shuffle is only worthwhile if it reduces the file count by more than this factor.
_MIN_COMPACTION_FACTOR = 4

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under `spark.checkpoint.dir` and return its path.

    It is deleted when the enclosing `scratch_scope` exits or, without one, at application exit.
    """
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/stockwire-{purpose}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, folder)
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running applications do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a scratch table and read it back.

    This truncates the lineage, freezes values that depend on partitioning, and gives downstream
    queries column pruning and accurate size statistics.
    """
    return _read_staged(df, create_scratch_folder(df.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        return _read_staged(compute(), folder)


def stage_parts(
    spark: SparkSession, compute: Callable[[], Iterable[DataFrame]]
) -> DataFrame:
    """Stage one or more parts like `stage_result`, keeping shuffle files for one part at a time."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope(), override_conf(spark, _SHUFFLE_CLEANUP_CONF):
        for part in compute():
            _append(part, folder)
    return spark.read.schema(part.schema).parquet(folder)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Reduce the partition count if the sources are too small to fill the shuffle partitions.

    Each partition is written as a file, and on a mounted folder Hadoop spawns several processes
    per file when its native library is missing. Only the final output is repartitioned, so
    upstream stages keep their parallelism. If the sources are large or of unknown size, the
    DataFrame is returned unchanged.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = estimate_source_bytes(df) // _TARGET_FILE_BYTES + 1
    return (
        df.repartition(target_partitions)
        if target_partitions * _MIN_COMPACTION_FACTOR < shuffle_partitions
        else df
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)


def _append(df: DataFrame, folder: str) -> None:
    """Append to a Parquet folder, using `compact_partitions` unless AQE coalescing is enabled."""
    coalescing_enabled = all(
        df.sparkSession.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS
    )
    (df if coalescing_enabled else compact_partitions(df)).write.mode("append").parquet(
        folder
    )


def _read_staged(df: DataFrame, folder: str) -> DataFrame:
    _append(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )
