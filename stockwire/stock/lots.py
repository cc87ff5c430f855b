"""Lot-level reports: sales after expiry, near-expiry stock and traceability for recalls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, when, year

from stockwire.functions.amounts import abs_or_zero, total
from stockwire.functions.dates import (
    FIRST_YEAR,
    date_literal,
    truncate_to_day,
    is_plausible_date,
)
from stockwire.functions.predicates import (
    is_purchase,
    is_purchase_return,
    is_sale,
    is_sale_return,
    all_not_null,
    is_non_empty,
    has_family,
)
from stockwire.plans.bills import (
    BILL_KEY,
    LOT_KEY,
    get_bills,
    get_bill_lines,
    lots,
    with_programme_code,
)
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family

_DELIVERY_FAMILIES = (Family.TRANSFER, Family.DEPOT_DELIVERY)


def expired_lot_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find sale lines whose lot expired before the sale date, ignoring implausible expiry dates."""
    tables = open_tables(spark, source)
    sale_date = truncate_to_day("busi_date")
    return (
        get_bill_lines(tables)
        .join(get_bills(tables).where(is_sale()), BILL_KEY)
        .join(lots(tables).where(is_plausible_date("invalid_date")), LOT_KEY)
        .where(sale_date > col("invalid_date"))
        .select(
            "tenant",
            "line_id",
            col("retail_id").alias("store_id"),
            "goods_id",
            "lot_no",
            sale_date.alias("sold_on"),
            "invalid_date",
            datediff(sale_date, "invalid_date").alias("days_expired"),
            abs_or_zero("goods_qty").alias("goods_qty"),
        )
    )


def near_expiry_stock(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    within_days: int = 90,
) -> DataFrame:
    """Find each store's on-hand lots that have expired or will expire within `within_days` days.

    The ledger has no lot information, so stock is derived from bills and excludes opening stock.
    """
    tables = open_tables(spark, source)
    days_to_expiry = datediff("invalid_date", date_literal(settings.run_time))
    is_near_expiry = (year("invalid_date") >= FIRST_YEAR) & (
        days_to_expiry <= within_days
    )
    increases_stock = (
        has_family(*_DELIVERY_FAMILIES, Family.OVERAGE)
        | is_purchase()
        | is_sale_return()
    )
    decreases_stock = (
        has_family(Family.DEPOT_RETURN, Family.LOSS) | is_purchase_return() | is_sale()
    )
    quantity = abs_or_zero("goods_qty")
    return (
        get_bill_lines(tables)
        .join(lots(tables).where(is_near_expiry), LOT_KEY)
        .join(get_bills(tables), BILL_KEY)
        .where(all_not_null("goods_id", "create_dept_id"))
        .withColumns({"store_id": col("create_dept_id"), "days_left": days_to_expiry})
        .groupBy(
            "tenant",
            "store_id",
            "goods_id",
            "lot_id",
            "lot_no",
            "invalid_date",
            "days_left",
        )
        .agg(
            total(
                when(increases_stock, quantity).when(decreases_stock, -quantity)
            ).alias("on_hand")
        )
        .where(col("on_hand") > 0)
    )


def lot_trace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate receipts, sales and buyers for each lot of an insured product across all tenants.

    Product and lot IDs are tenant-specific, so lots are keyed by programme code and lot number.
    """
    tables = open_tables(spark, source)
    is_receipt = has_family(*_DELIVERY_FAMILIES) | is_purchase()
    receipts_and_sales_df = get_bills(tables).where(is_receipt | is_sale())
    is_sale_family = has_family(Family.SALE)
    buyer_id = when(is_sale_family & is_non_empty("yb_id_card"), col("yb_id_card"))
    return (
        with_programme_code(get_bill_lines(tables), tables, settings)
        .join(lots(tables).where(is_non_empty("lot_no")), LOT_KEY)
        .join(receipts_and_sales_df, BILL_KEY)
        .groupBy("goods_code", "lot_no")
        .agg(
            count_distinct("tenant").alias("tenants"),
            count_distinct("tenant", "create_dept_id").alias("stores"),
            total(F.abs("goods_qty"), where=~is_sale_family).alias("received_qty"),
            total(F.abs("goods_qty"), where=is_sale_family).alias("sold_qty"),
            count_distinct(buyer_id).alias("buyers"),
            F.min("busi_date").alias("first_seen"),
            F.max("busi_date").alias("last_seen"),
        )
    )
