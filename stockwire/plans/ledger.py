"""Movement quantities and the flags that track whether a movement has been reported.

An upload never updates the ledger in place. It writes its flag changes to a small table, and they
are merged into the ledger when it is read or copied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, max_by, when

from stockwire.functions.predicates import has_opening_marker
from stockwire.operators.lookups import broadcast_if_small, stage_and_broadcast_if_small
from stockwire.operators.sieve import bit_mask, has_bit, word_index
from stockwire.sources.registry import get_listed_tenants
from stockwire.sources.tables import Tables

MOVEMENT_KEY = ["movement_id", "tenant"]


def with_quantity(movements: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `goods_qty`, the signed sum of each movement's line quantities; null if there are none.

    Lines are aggregated before the join to avoid skew from movements with many lines.
    """
    quantities = (
        lines.withColumnRenamed("doc_id", "movement_id")
        .groupBy(*MOVEMENT_KEY)
        .agg(F.sum("goods_qty").alias("goods_qty"))
    )
    return movements.join(quantities, MOVEMENT_KEY, "left")


def build_opening_resets(tables: Tables) -> DataFrame:
    """Build flag changes that reopen opening stock for all listed tenants, third-party included."""
    return (
        tables.movements.where(has_opening_marker())
        .join(
            broadcast_if_small(get_listed_tenants(tables.tenant_registry)),
            "tenant",
            "semi",
        )
        .selectExpr("tenant", "id AS movement_id", "false AS reported")
    )


def build_flag_changes(
    reported: DataFrame, resets: DataFrame | None = None
) -> DataFrame:
    """Build one flag change per movement. A report row sets `reported` and overrides any reset."""
    changes = reported.select(*MOVEMENT_KEY, lit(True).alias("reported"))
    if resets is not None:
        changes = changes.unionByName(resets)
    return changes.groupBy(*MOVEMENT_KEY).agg(F.max("reported").alias("reported"))


def get_latest_flags(changes: DataFrame) -> DataFrame:
    """Return the flag change with the highest `run_no` for each movement."""
    return changes.groupBy(*MOVEMENT_KEY).agg(
        max_by("reported", "run_no").alias("reported")
    )


def merge_flag_bitmaps(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge flag changes into the earlier bitmaps in `run_no` order.

    Each `word` covers 64 movement ids with two bitmaps: `changed` marks the flags that were
    changed, and `reported` marks which of those are now set.
    """
    mask = bit_mask("movement_id")
    run_bitmaps = changes.groupBy(
        "tenant", word_index("movement_id").alias("word"), "run_no"
    ).agg(
        bit_or(mask).alias("changed"),
        bit_or(when(col("reported"), mask).otherwise(0)).alias("reported"),
    )
    sorted_runs_sql = "sort_array(collect_list(struct(run_no, changed, reported)))"
    latest_flags_sql = f"aggregate({sorted_runs_sql}, 0L, (bits, run) -> bits & ~run.changed | run.reported)"
    return (
        run_bitmaps.unionByName(earlier.withColumn("run_no", lit(0)))
        .groupBy("tenant", "word")
        .agg(
            bit_or("changed").alias("changed"), expr(latest_flags_sql).alias("reported")
        )
    )


def apply_flags(movements: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply bitmaps from `merge_flag_bitmaps` to the ledger, changing only the reported flag."""
    flag = when(has_bit("changed", "id"), has_bit("reported", "id"))
    return (
        movements.withColumn("word", word_index("id"))
        .join(stage_and_broadcast_if_small(bitmaps), ["word", "tenant"], "left")
        .withColumn("yb_complete_flag", coalesce(flag, "yb_complete_flag"))
        .select(*movements.columns)
    )


def reset_reported_flags(movements: DataFrame) -> DataFrame:
    """Mark every movement as unreported."""
    return movements.withColumn("yb_complete_flag", lit(False))
