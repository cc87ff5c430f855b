"""Audits of ledger timeliness and consistency with the source bills."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, last_day, lit, when

from stockwire.functions.amounts import abs_or_zero, total
from stockwire.functions.bills import source_family
from stockwire.functions.dates import truncate_to_day, truncate_to_month
from stockwire.functions.predicates import is_posted, all_not_null
from stockwire.operators.quantiles import histogram_quantile
from stockwire.operators.unions import union_all
from stockwire.plans.ledger import with_quantity
from stockwire.plans.master import STORE_KEY
from stockwire.plans.postings import (
    BACK_OFFICE_FAMILIES,
    build_all_postings,
    build_bill_postings,
)
from stockwire.plans.tenants import get_native_tenants, get_third_party_tenants
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Outcome


def posting_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the delay in days from business date to ledger entry, per tenant and month.

    Use this to decide when a month's report can be considered complete. Quantiles are exact.
    """
    group_cols = ["tenant", "month"]
    entry_date = truncate_to_day("created_at")
    histogram = (
        open_tables(spark, source)
        .movements.where(is_posted() & all_not_null("busi_date", "created_at"))
        .withColumns(
            {
                "month": truncate_to_month("busi_date"),
                "days": datediff(entry_date, "busi_date"),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            count("*").alias("count"),
            count_if(entry_date > last_day("busi_date")).alias("after_month_end"),
        )
    )
    month_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(month_window.orderBy("days")),
            "all": F.sum("count").over(month_window),
        }
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("movements"),
        F.sum("after_month_end").alias("after_month_end"),
        histogram_quantile("days", "so_far", "all", 50).alias("median_days"),
        histogram_quantile("days", "so_far", "all", 99).alias("p99_days"),
        F.max("days").alias("max_days"),
    )


def ledger_bill_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find native tenants' bill lines that are missing, unposted, double-posted or mismatched.

    Uses a union and one aggregation to avoid join skew from lines with many postings.
    """
    tables = open_tables(spark, source)
    native_tables = tables.among(get_native_tenants(tables))
    postings = (
        _get_movements_with_quantity(native_tables)
        .withColumn("family", source_family())
        .where(is_posted() & all_not_null("source_id", "family"))
        .selectExpr(
            "tenant",
            "family",
            "source_id AS line_id",
            "movement_id",
            "goods_id AS ledger_goods_id",
            "goods_qty AS ledger_qty",
        )
    )
    bill_lines = native_tables.bill_lines.selectExpr(
        "tenant",
        "family",
        "id AS line_id",
        "true AS is_billed",
        "goods_id",
        "goods_qty",
    )
    comparison = (
        union_all([postings, bill_lines])
        .groupBy("tenant", "family", "line_id")
        .agg(
            count("movement_id").alias("postings"),
            abs_or_zero(F.max("goods_qty")).alias("bill_qty"),
            total("ledger_qty").alias("ledger_qty"),
            F.max("is_billed").alias("is_billed"),
            F.max("goods_id").eqNullSafe(F.max("ledger_goods_id")).alias("same_goods"),
        )
    )
    finding = (
        when(~all_not_null("is_billed"), "no_line")
        .when(col("postings") == 0, "unposted")
        .when(col("postings") > 1, "double_posted")
        .when(~col("same_goods"), "goods_differ")
        .when(col("ledger_qty") != col("bill_qty"), "quantity_differs")
    )
    return (
        comparison.withColumn("finding", finding)
        .where(all_not_null("finding"))
        .select(
            "tenant",
            "family",
            "line_id",
            "finding",
            "postings",
            "bill_qty",
            "ledger_qty",
        )
    )


def rebuild_ledger_diff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Diff the stored and rebuilt ledgers, returning added, removed and changed source rows."""
    tables = open_tables(spark, source)
    key_cols = ("tenant", "come_from", "source_id")
    stored = _get_movements_with_quantity(tables.among(get_third_party_tenants(tables)))
    rebuilt = build_all_postings(tables, settings).where(
        col("outcome") == Outcome.POSTED
    )
    is_new = col("is_new")
    comparison = (
        stored.selectExpr(*key_cols, "goods_qty", "false AS is_new")
        .unionByName(rebuilt.selectExpr(*key_cols, "goods_qty", "true AS is_new"))
        .groupBy(*key_cols)
        .agg(
            count_if(~is_new).alias("old_movements"),
            count_if(is_new).alias("new_movements"),
            total("goods_qty", where=~is_new).alias("old_qty"),
            total("goods_qty", where=is_new).alias("new_qty"),
        )
    )
    old_count = col("old_movements")
    new_count = col("new_movements")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when((old_count != new_count) | (col("old_qty") != col("new_qty")), "changed")
    )
    changes = comparison.withColumn("change", change_type).where(all_not_null("change"))
    return changes.select(
        *key_cols, "change", old_count, new_count, "old_qty", "new_qty"
    )


def single_store_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how treating chains as single stores affects rebuilt purchases and stock counts.

    Returns one row per tenant, store and bill type whose totals `force_single_store` would change.
    """
    tables = open_tables(spark, source)
    postings = [
        build_bill_postings(
            tables, replace(settings, force_single_store=forced), BACK_OFFICE_FAMILIES
        )
        .where(col("outcome") == Outcome.POSTED)
        .withColumn("forced", lit(forced))
        for forced in (False, True)
    ]
    is_forced = col("forced")
    return (
        union_all(postings)
        .groupBy(*STORE_KEY, "bill_type")
        .agg(
            count_if(~is_forced).alias("movements"),
            count_if(is_forced).alias("forced_movements"),
            total("goods_qty", where=~is_forced).alias("goods_qty"),
            total("goods_qty", where=is_forced).alias("forced_qty"),
        )
        .where("movements != forced_movements OR goods_qty != forced_qty")
    )


def _get_movements_with_quantity(tables: Tables) -> DataFrame:
    movements = tables.movements.withColumnRenamed("id", "movement_id")
    return with_quantity(movements, tables.movement_lines)
