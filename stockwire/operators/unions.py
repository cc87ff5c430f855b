"""Unions of many DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    A balanced union tree keeps planning time near linear when there is one DataFrame per tenant.
    """
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )
