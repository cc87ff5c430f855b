"""SparkSession setup and performance tuning. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Split skewed join partitions, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over sort-merge when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# These take effect only when a session is created.
STARTUP_CONF = {
    # By default PySpark captures the call site of every expression, which slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An upload overflows the default codegen cache, which would force every batch to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create the session. `spark-submit` settings take precedence over `RECOMMENDED_CONF`."""
    builder = builder or SparkSession.builder.appName("stockwire")
    spark = builder.config(map=STARTUP_CONF).getOrCreate()
    for key, value in filter_unset_conf(spark, RECOMMENDED_CONF).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
