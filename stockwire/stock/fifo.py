"""First-in, first-out (FIFO) allocation of receipts to issues.

A product's receipts and issues each form consecutive intervals of cumulative quantity. From the
start of any interval, the latest receipt and the latest issue overlap until one of them ends. This
takes two running aggregations and avoids joining each issue against all receipts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, lit, struct, when

from stockwire.functions.amounts import TOTAL_TYPE, total
from stockwire.functions.predicates import is_inward, all_not_null
from stockwire.operators.running import SkewAwareWindow
from stockwire.operators.unions import union_all
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.stock.balances import STOCK_KEY, get_stock_changes


def fifo_issue_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per matched issue and receipt, with the allocated quantity and days in stock.

    Any quantity issued in excess of total receipts gets a row with a null `receipt_id`.
    """
    interval = struct("start", "end", "movement_id", "busi_date")
    quantity_window = SkewAwareWindow(STOCK_KEY, ["start", "inward"])
    interval_pairs_df = quantity_window.running(
        quantity_window.slice(_build_quantity_intervals(open_tables(spark, source))),
        receipt=(F.max, when(col("inward"), interval)),
        issue=(F.max, when(~col("inward"), interval)),
    )
    overlap = least("receipt.end", "issue.end") - col("start")
    return interval_pairs_df.where(
        all_not_null("receipt", "issue") & (overlap > 0)
    ).select(
        "tenant",
        col("issue.movement_id").alias("issue_id"),
        col("receipt.movement_id").alias("receipt_id"),
        "store_id",
        "goods_id",
        overlap.cast(TOTAL_TYPE).alias("goods_qty"),
        datediff("issue.busi_date", "receipt.busi_date").alias("days_held"),
    )


def _build_quantity_intervals(tables: Tables) -> DataFrame:
    """Compute each movement's `start` and `end`, plus a final open-ended receipt with a null ID."""
    movements_df = (
        get_stock_changes(tables)
        .where(all_not_null("busi_date") & (col("goods_qty") > 0))
        .select(
            *STOCK_KEY,
            is_inward().alias("inward"),
            "busi_date",
            "movement_id",
            "goods_qty",
        )
    )
    date_window = SkewAwareWindow([*STOCK_KEY, "inward"], ["busi_date", "movement_id"])
    sliced_df = date_window.slice(movements_df)
    intervals_df = date_window.running(sliced_df, end=(F.sum, col("goods_qty"))).select(
        *STOCK_KEY,
        "inward",
        "busi_date",
        "movement_id",
        (col("end") - col("goods_qty")).alias("start"),
        "end",
    )
    shortfall_intervals_df = sliced_df.groupBy(*STOCK_KEY).agg(
        lit(True).alias("inward"),
        total("goods_qty", where=col("inward")).alias("start"),
    )
    return union_all([intervals_df, shortfall_intervals_df])
