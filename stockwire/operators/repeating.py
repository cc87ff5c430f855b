"""Replicate rows by a count, avoiding a join whose only purpose is to multiply them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, explode, lit


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Repeat each row `times` times, dropping rows where `times` is 0 or null."""
    copies = explode(array_repeat(lit(True), times.cast("int")))
    return rows.withColumn("_copy", copies).drop("_copy")
