"""Moving average cost, computed without processing a product's full history in a single task.

Stock floored at zero equals the running sum of its changes minus that sum's running minimum
(Lindley's recursion). Given the stock, each line is an affine transform of the unit cost and the
cost of sales, and these transforms can be composed range by range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from stockwire.functions.amounts import TOTAL_TYPE
from stockwire.functions.predicates import (
    is_purchase,
    is_sale,
    all_not_null,
    has_family,
)
from stockwire.operators.running import SkewAwareWindow
from stockwire.plans.bills import join_lines_to_bills
from stockwire.plans.master import GOODS_KEY
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Family


def moving_average_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's closing stock, moving average unit cost and cost of goods sold.

    Sales that exceed available stock are costed normally and also counted in `uncovered_qty`.
    """
    history_window = SkewAwareWindow(GOODS_KEY, ["busi_date", "is_sale", "line_id"])
    transactions_df = history_window.slice(
        _get_sales_and_purchases(open_tables(spark, source))
    )
    transactions_df = history_window.running(
        transactions_df, net=(F.sum, col("change"))
    )
    transactions_df = history_window.running(
        transactions_df, shortfall=(F.max, greatest(-col("net"), lit(0)))
    )
    totals_df = history_window.reduce(
        transactions_df.withColumn("effect", _build_cost_transform()),
        "effect",
        _compose_transforms,
        change=F.sum,
        shortfall=F.max,
    )
    return totals_df.select(
        *GOODS_KEY,
        (col("change") + col("shortfall")).cast(TOTAL_TYPE).alias("stock_qty"),
        col("effect.added").alias("unit_cost"),
        col("effect.expensed").alias("cost_of_sales"),
        col("shortfall").cast(TOTAL_TYPE).alias("uncovered_qty"),
    )


def _get_sales_and_purchases(tables: Tables) -> DataFrame:
    is_sale_or_priced_purchase = is_sale() | (
        is_purchase() & all_not_null("unit_price")
    )
    is_sale_family = has_family(Family.SALE)
    quantity = F.abs("goods_qty")
    return (
        join_lines_to_bills(tables, Family.SALE, Family.PURCHASE)
        .where(
            is_sale_or_priced_purchase
            & all_not_null("goods_id", "busi_date")
            & (col("goods_qty") != 0)
        )
        .select(
            *GOODS_KEY,
            "busi_date",
            is_sale_family.alias("is_sale"),
            "line_id",
            when(is_sale_family, -quantity).otherwise(quantity).alias("change"),
            F.abs("unit_price").cast("double").alias("price"),
        )
    )


def _build_cost_transform() -> Column:
    """Build a line's transform: sales are expensed at the average cost and purchases update it."""
    quantity = F.abs("change").cast("double")
    stock_after = col("net") + col("shortfall")
    prior_stock_weight = (stock_after - col("change")).cast(
        "double"
    ) / stock_after.cast("double")
    weighted_price = quantity * col("price") / stock_after.cast("double")
    sale_transform = _build_affine_transform(
        kept=1.0, added=0.0, sold=quantity, expensed=0.0
    )
    purchase_transform = _build_affine_transform(
        kept=prior_stock_weight, added=weighted_price, sold=0.0, expensed=0.0
    )
    return when(col("is_sale"), sale_transform).otherwise(purchase_transform)


def _build_affine_transform(**coefficients: Column | float) -> Column:
    """Pack the coefficients of an affine cost transform into a struct.

    Unit cost c becomes `kept` * c + `added`; cost of sales increases by `sold` * c + `expensed`.
    """
    return struct(*(lit(value).alias(name) for name, value in coefficients.items()))


def _compose_transforms(first: Column, second: Column) -> Column:
    return _build_affine_transform(
        kept=second["kept"] * first["kept"],
        added=second["kept"] * first["added"] + second["added"],
        sold=first["sold"] + second["sold"] * first["kept"],
        expensed=first["expensed"]
        + second["sold"] * first["added"]
        + second["expensed"],
    )
