"""Running sums, minima and maxima, and ordered reductions, over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nvl2,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from stockwire.operators.numbering import get_block_number
from stockwire.operators.staging import stage

HOT_GROUP_ROWS_KEY = "spark.stockwire.hotGroupRows"
_MIN_HOT_GROUP_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100
_BLOCK_ROWS = 4096

Aggregate = Callable[[Column | str], Column]
AggregateSpec = tuple[Aggregate, Column]

# How to merge each aggregate's partial results from two ranges of rows.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window over non-null `keys`, sorted by `order`, that distributes hot groups across tasks.

    `slice` range-partitions each hot group. `running` evaluates each range independently and then
    merges in the aggregate of the preceding ranges. Other groups use a regular window, and the
    result does not depend on which groups were split.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Stage `df` and add `_slice`: the range ID for rows in hot groups, otherwise null."""
        df = stage(df).withColumn("_key_hash", xxhash64(*self.keys))
        hot_key_hashes = _find_hot_groups(df)
        if not hot_key_hashes:
            return df.withColumn("_slice", lit(None).cast("int"))
        is_hot = col("_key_hash").isin(hot_key_hashes)
        hot_df = df.where(is_hot).repartitionByRange(*self.keys, *self.order)
        sliced_df = stage(hot_df.withColumn("_slice", spark_partition_id()))
        return df.where(~is_hot).unionByName(sliced_df, allowMissingColumns=True)

    def running(self, sliced_df: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add a column per running aggregate, from the start of the group through the current row.

        Each aggregate pairs `F.sum`, `F.min` or `F.max` with its input: `stock=(F.sum, change)`.
        """
        running_window = self._in_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partials = {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in aggregates.items()
        }
        merged = {
            name: _MERGE_FUNCTIONS[agg_fn](col(f"_before.{name}"), col(name))
            for name, (agg_fn, _) in aggregates.items()
        }
        # Safe to broadcast: neither hot groups nor their ranges outnumber the shuffle partitions.
        preceding_df = broadcast(self._before_each_range(sliced_df, aggregates))
        return (
            sliced_df.withColumns(partials)
            .join(preceding_df, ["_slice", *self.keys], "left")
            .withColumns(merged)
            .drop("_before")
        )

    def neighbour(
        self, sliced_df: DataFrame, column: str, output_col: str, step: int
    ) -> DataFrame:
        """Add the lead (`step` 1) or lag (-1) of `column` within each group, or null if none.

        The order columns must be ascending and uniquely identify each row within a group.
        """
        boundary_value = (min_by if step > 0 else max_by)(
            column, struct(*self.order)
        ).alias("_edge")
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        boundaries_df = (
            sliced_df.where(isnotnull("_slice"))
            .groupBy("_slice", *self.keys)
            .agg(boundary_value)
        )
        adjacent_df = broadcast(
            boundaries_df.withColumn("_edge", lead("_edge", step).over(group_window))
        )
        return (
            sliced_df.withColumn(
                "_near", lead(struct(column), step).over(self._in_range())
            )
            .join(adjacent_df, ["_slice", *self.keys], "left")
            .withColumn(output_col, nvl2("_near", f"_near.{column}", "_edge"))
            .drop("_near", "_edge")
        )

    def reduce(
        self,
        sliced_df: DataFrame,
        column: str,
        combine: Callable[[Column, Column], Column],
        **aggregates: Aggregate,
    ) -> DataFrame:
        """Reduce each group to one row by combining the values of `column` in order.

        `combine` must be associative. It is applied to blocks of rows, then to a range's blocks,
        then to a group's ranges, so no array has to hold a whole group. `aggregates` maps other
        columns to keep to their aggregate functions, as in `quantity=F.sum`.
        """
        values = sort_array(collect_list(struct("_place", column)))[column].alias(
            "_values"
        )
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        tail = F.slice("_values", 2, size("_values"))
        combined = aggregate(tail, get("_values", 0), combine)

        def merge(df: DataFrame, *extra_keys: str) -> DataFrame:
            merged_df = df.groupBy("_key_hash", *self.keys, *extra_keys).agg(
                values, *agg_exprs
            )
            return merged_df.withColumn(column, combined).drop("_values")

        df = sliced_df.withColumn("_place", row_number().over(self._in_range()))
        df = df.withColumn("_block", get_block_number("_place", _BLOCK_ROWS))
        blocks_df = merge(df, "_slice", "_block").withColumnRenamed("_block", "_place")
        ranges_df = merge(blocks_df, "_slice").withColumnRenamed("_slice", "_place")
        return merge(ranges_df).drop("_key_hash")

    def _in_range(self) -> WindowSpec:
        """Return the window over a single range of a group.

        The hash comes first because Spark sorts fastest with a high-cardinality leading key.
        """
        return Window.partitionBy("_key_hash", "_slice", *self.keys).orderBy(
            *self.order
        )

    def _before_each_range(
        self, sliced_df: DataFrame, aggregates: dict[str, AggregateSpec]
    ) -> DataFrame:
        """Return one row per range of a hot group, with aggregates over all preceding ranges."""
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_aggs = (
            agg_fn(name).over(preceding_window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
        return (
            sliced_df.where(isnotnull("_slice"))
            .groupBy("_slice", *self.keys)
            .agg(
                *(
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in aggregates.items()
                )
            )
            .select("_slice", *self.keys, struct(*preceding_aggs).alias("_before"))
        )


def _find_hot_groups(df: DataFrame) -> list[int]:
    """Return key hashes of groups estimated, by sampling, to exceed half an average partition.

    The result is capped at the partition count, as any further group fits in a single partition
    and needs no splitting.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    row_count = df.count()
    default_threshold = max(_MIN_HOT_GROUP_ROWS, row_count // (2 * num_partitions))
    threshold = int(conf.get(HOT_GROUP_ROWS_KEY, str(default_threshold)))
    if row_count <= threshold:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    hot_groups_df = (
        df.select("_key_hash")
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
    )
    return [key_hash for key_hash, _ in hot_groups_df.take(num_partitions)]
