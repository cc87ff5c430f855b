"""Exact co-occurrence counts for item pairs that share at least `n` baskets of any size.

Generating all pairs in a large basket is quadratic in its size, so each item defers its `n - 1`
largest baskets. A frequent pair must also co-occur elsewhere, so deferred baskets generate no
candidate pairs and only verify those found in other baskets. This is the prefix filter of
Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning" (2006).
The remaining items of a large basket are split into tiles, so that no task pairs up more than about
`TILE_ITEMS` items at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.staging import stage

TILE_ITEMS = 32


def find_frequent_pairs(
    items_df: DataFrame, group_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the pairs `item` < `other` that share at least `n` baskets, counted in `baskets`.

    `items_df` must have distinct (`basket`, `item`) rows, with both IDs scoped to `group_keys`. It
    is read several times, so it should be materialized.
    """
    basket_key = [*group_keys, "basket"]
    pair_key = [*group_keys, "item", "other"]
    sizes_df = items_df.groupBy(*basket_key).agg(count("*").alias("size"))
    sized_items_df = items_df.join(
        stage_and_broadcast_if_small(sizes_df.where(col("size") > TILE_ITEMS)),
        basket_key,
        "left",
    )
    large_basket_items_df = sized_items_df.where(col("size").isNotNull())
    deferred_df = stage_and_broadcast_if_small(
        _get_largest_baskets(large_basket_items_df, group_keys, n - 1)
    )
    prefix_df = sized_items_df.join(deferred_df, [*group_keys, "item"], "left").where(
        ~array_contains("set_aside", col("basket")).eqNullSafe(True)
    )
    candidates_df = stage(
        _count_pairs_by_tile(prefix_df, group_keys).groupBy(*pair_key).count()
    )
    deferred_matches_df = _find_deferred_cooccurrences(
        candidates_df, deferred_df, large_basket_items_df, group_keys
    )
    return (
        candidates_df.unionByName(
            deferred_matches_df.select(*pair_key, lit(1).alias("count"))
        )
        .groupBy(*pair_key)
        .agg(F.sum("count").alias("baskets"))
        .where(col("baskets") >= n)
    )


def _get_largest_baskets(
    items_df: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    size_window = Window.partitionBy(*group_keys, "item").orderBy(
        desc("size"), "basket"
    )
    return (
        items_df.withColumn("place", row_number().over(size_window))
        .where(col("place") <= limit)
        .groupBy(*group_keys, "item")
        .agg(collect_list("basket").alias("set_aside"))
    )


def _count_pairs_by_tile(items_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Emit each item pair once per basket, using a self-join keyed on the items' two tiles."""
    num_tiles = coalesce(ceil(col("size") / TILE_ITEMS), lit(1))
    tile = pmod(xxhash64("item"), num_tiles)
    left_df = items_df.select(
        *group_keys,
        "basket",
        col("item").alias("one"),
        tile.alias("low"),
        explode(sequence(tile, num_tiles - 1)).alias("high"),
    )
    right_df = items_df.select(
        *group_keys,
        "basket",
        col("item").alias("two"),
        explode(sequence(lit(0), tile)).alias("low"),
        tile.alias("high"),
    )
    return (
        left_df.join(right_df, ["basket", *group_keys, "low", "high"])
        .where((col("low") < col("high")) | (col("one") < col("two")))
        .selectExpr(
            *group_keys, "least(one, two) AS item", "greatest(one, two) AS other"
        )
    )


def _find_deferred_cooccurrences(
    pairs_df: DataFrame,
    deferred_df: DataFrame,
    large_basket_items_df: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Return one row per pair and basket that contains both items and was deferred by either."""
    deferred_baskets = array_distinct(
        flatten(array_compact(array("set_aside", "other_set_aside")))
    )
    return (
        pairs_df.join(deferred_df, [*group_keys, "item"], "left")
        .join(
            deferred_df.toDF(*group_keys, "other", "other_set_aside"),
            [*group_keys, "other"],
            "left",
        )
        .withColumn("basket", explode(deferred_baskets))
        .join(large_basket_items_df, [*group_keys, "basket", "item"], "semi")
        .join(
            large_basket_items_df.withColumnRenamed("item", "other"),
            [*group_keys, "basket", "other"],
            "semi",
        )
    )
