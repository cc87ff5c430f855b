"""Connected components by randomized contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stockwire.operators.staging import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges (`node`, `other`) with their `component`.

    Each pass merges every node into the neighbour with the lowest hash. Reseeding the hash shrinks
    the graph by a constant fraction regardless of topology, so even a long chain takes a
    logarithmic number of passes, each smaller than the last. Each seed is used for two passes,
    which collapses a hub with all its neighbours. Neighbours are only aggregated, never collected
    into a list. The label is one of the component's nodes.
    """
    merges = []
    edges_df = stage(edges_df.select("node", "other"))
    while True:
        merges.append(stage(_find_merge_targets(edges_df, seed=len(merges) // 2)))
        edges_df = stage(_contract_edges(edges_df, merges[-1]))
        if edges_df.isEmpty():
            break
    labels_df = merges.pop()
    for targets_df in reversed(merges):
        target_labels_df = labels_df.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        labels_df = targets_df.join(target_labels_df, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels_df


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = ("node", "other")
    hashed_endpoints = [
        struct(xxhash64(lit(seed), name), col(name).alias("id")) for name in endpoints
    ]
    return (
        edges_df.select(
            explode(array(*endpoints)).alias("node"),
            least(*hashed_endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )


def _contract_edges(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, dropping self-loops and duplicate edges."""
    return (
        edges_df.join(targets_df.toDF("node", "one"), "node")
        .join(targets_df.toDF("other", "two"), "other")
        .where(col("one") != col("two"))
        .select(
            least("one", "two").alias("node"), greatest("one", "two").alias("other")
        )
        .distinct()
    )
