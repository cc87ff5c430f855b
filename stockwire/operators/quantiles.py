"""Exact quantiles from a histogram, so that duplicate values are counted rather than sorted."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_quantile(
    value_col: str, cumulative_count_col: str, total_count_col: str, percent: int
) -> Column:
    """Return an aggregate for the value at ascending rank ceil(n * percent / 100) of n values.

    Each group must have one row per distinct value, with its inclusive cumulative count.
    """
    reaches_rank = col(cumulative_count_col) * 100 >= col(total_count_col) * percent
    return F.min(when(reaches_rank, col(value_col)))
