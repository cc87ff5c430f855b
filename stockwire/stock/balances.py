"""Current balances, monthly balances and negative stock per store and product, from the ledger.

Window functions run over pre-aggregated days or months, so partition size is bounded by the date
range regardless of how many movements a product has.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    month,
    sequence,
    when,
    year,
)

from stockwire.functions.amounts import TOTAL_TYPE, zero_if_null, total
from stockwire.functions.dates import truncate_to_month
from stockwire.functions.predicates import is_inward, is_posted, all_not_null
from stockwire.operators.unions import union_all
from stockwire.plans.layouts import MOVEMENT_COLUMNS
from stockwire.plans.ledger import with_quantity
from stockwire.plans.report import movement_rows, opening_rows, select_reported_rows
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import BillType

STOCK_KEY = ["tenant", "store_id", "goods_id"]


def stock_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute received, issued and on-hand quantities per store and product over the full ledger."""
    return (
        get_stock_changes(open_tables(spark, source))
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("movements"),
            *sum_in_out_quantities(),
            total(_signed_quantity()).alias("balance"),
            F.max("busi_date").alias("last_date"),
        )
    )


def monthly_stock_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Compute opening, in, out and closing stock for each month from a product's first to its last.

    Movements are assigned to months by business date, even if they were entered late.
    """
    month_window = Window.partitionBy(*STOCK_KEY).orderBy("month")
    month_index = year("month") * 12 + month("month")
    net_change = col("qty_in") - col("qty_out")
    active_months_df = (
        get_stock_changes(open_tables(spark, source))
        .where(all_not_null("busi_date"))
        .groupBy(*STOCK_KEY, truncate_to_month("busi_date").alias("month"))
        .agg(*sum_in_out_quantities())
        .withColumns(
            {
                "closing_qty": F.sum(net_change).over(month_window).cast(TOTAL_TYPE),
                "idle_months": zero_if_null(
                    lead(month_index).over(month_window) - month_index - 1
                ),
            }
        )
    )
    zero_filled_quantities = {
        name: expr(f"if(ahead = 0, {name}, 0)") for name in ("qty_in", "qty_out")
    }
    return (
        active_months_df.withColumn("ahead", explode(sequence(lit(0), "idle_months")))
        .withColumns(zero_filled_quantities)
        .select(
            *STOCK_KEY,
            add_months("month", "ahead").alias("month"),
            (col("closing_qty") - net_change).cast(TOTAL_TYPE).alias("opening_qty"),
            "qty_in",
            "qty_out",
            "closing_qty",
        )
    )


def negative_stock_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the periods in which a store's balance of a product was negative.

    These indicate unrecorded receipts. `recovered_date` is null for an ongoing episode.
    """
    day_window = Window.partitionBy(*STOCK_KEY).orderBy("busi_date")
    preceding_days_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    business_date = col("busi_date")
    is_negative = col("balance") < 0
    return (
        get_stock_changes(open_tables(spark, source))
        .where(all_not_null("busi_date"))
        .groupBy(*STOCK_KEY, "busi_date")
        .agg(total(_signed_quantity()).alias("change"))
        .withColumn("balance", F.sum("change").over(day_window).cast(TOTAL_TYPE))
        # Count only preceding days so the recovery date stays in the episode that it ends.
        .withColumn("episode", count_if(~is_negative).over(preceding_days_window))
        .groupBy(*STOCK_KEY, "episode")
        .agg(
            F.min(business_date).alias("start_date"),
            F.min(when(~is_negative, business_date)).alias("recovered_date"),
            F.min("balance").alias("lowest_balance"),
            count_if(is_negative).alias("active_days"),
        )
        .where(col("active_days") > 0)
        .drop("episode")
    )


def reported_stock_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the balance per store and programme code that the receiver can derive from one upload.

    The balance is opening stock plus reported receipts minus reported issues, with each movement
    counted once. Unlike `stock_balance`, it takes quantities from bills and directions from flows.
    """
    tables = open_tables(spark, source)
    programme_only_settings = replace(settings, programme_codes_only=True)
    group_key = ("tenant", "retail_code", "goods_code")
    opening_df = opening_rows(tables, programme_only_settings).select(
        *group_key, col("goods_qty").alias("opening_qty")
    )
    movements_df = select_reported_rows(
        movement_rows(tables, programme_only_settings), MOVEMENT_COLUMNS
    )
    is_receipt = col("bill_type").isin(*BillType.RECEIPTS)
    return (
        union_all(
            [opening_df, movements_df.select(*group_key, "bill_type", "goods_qty")]
        )
        .groupBy(*group_key)
        .agg(
            total("opening_qty").alias("opening_qty"),
            total("goods_qty", where=is_receipt).alias("qty_in"),
            total("goods_qty", where=~is_receipt).alias("qty_out"),
        )
        .withColumn("balance", expr("opening_qty + qty_in - qty_out").cast(TOTAL_TYPE))
    )


def filter_stock_movements(movements_df: DataFrame) -> DataFrame:
    """Filter to movements that affect stock: posted, with a store, product and direction."""
    affects_stock = is_posted() & all_not_null(
        "create_dept_id", "goods_id", "inout_flag"
    )
    return movements_df.where(affects_stock).withColumnsRenamed(
        {"id": "movement_id", "create_dept_id": "store_id"}
    )


def get_stock_changes(tables: Tables) -> DataFrame:
    """Return the ledger movements selected by `filter_stock_movements`, with their `goods_qty`."""
    return with_quantity(
        filter_stock_movements(tables.movements), tables.movement_lines
    )


def sum_in_out_quantities() -> tuple[Column, Column]:
    """Return the aggregate expressions for `qty_in` and `qty_out`."""
    return (
        total("goods_qty", where=is_inward()).alias("qty_in"),
        total("goods_qty", where=~is_inward()).alias("qty_out"),
    )


def _signed_quantity() -> Column:
    return when(is_inward(), col("goods_qty")).otherwise(-col("goods_qty"))
