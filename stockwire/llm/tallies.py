"""Element-wise summation of fixed-size arrays, such as model statistics, across partitions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_sparse_batch(array: np.ndarray) -> pa.RecordBatch:
    """Convert an array's nonzero elements to (flat index, value) rows."""
    indices = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": indices, "value": array.take(indices).astype(float)}
    )


def sum_partition_arrays(
    df: DataFrame, partition_fn: Callable, shape: int | tuple[int, ...]
) -> np.ndarray:
    """Sum the arrays that `partition_fn` yields per partition in `to_sparse_batch` format."""
    sums = (
        df.mapInArrow(partition_fn, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    array = np.zeros(shape)
    array.put(*(column.to_numpy() for column in sums.toArrow().columns))
    return array
