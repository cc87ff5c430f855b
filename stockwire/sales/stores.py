"""Store-level revenue and inventory shrinkage metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from stockwire.functions.amounts import (
    PRODUCT_TYPE,
    zero_if_null,
    safe_divide,
    receivable,
    total,
)
from stockwire.functions.bills import line_price, net_of_returns
from stockwire.functions.dates import truncate_to_day, truncate_to_month
from stockwire.functions.predicates import (
    is_sale,
    is_sale_or_return,
    is_sale_return,
    all_not_null,
    has_family,
)
from stockwire.plans.bills import get_bills, with_line_totals
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family


def daily_store_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bill counts, sales, returns and insured revenue by store and day.

    `receivable` is the value of sales at their unit prices, before discounts.
    """
    tables = open_tables(spark, source)
    line_receivable = receivable("goods_qty", "unit_price")
    return (
        get_bills(tables)
        .where(is_sale_or_return() & all_not_null("retail_id", "busi_date"))
        .transform(
            with_line_totals,
            tables,
            money=F.sum(F.abs("real_money")),
            due=F.sum(line_receivable),
        )
        .withColumns(
            {"store_id": col("retail_id"), "sale_date": truncate_to_day("busi_date")}
        )
        .groupBy("tenant", "store_id", "sale_date")
        .agg(
            count_if(is_sale()).alias("sale_bills"),
            count_if(is_sale_return()).alias("return_bills"),
            total("money", where=is_sale()).alias("sale_money"),
            total("money", where=is_sale_return()).alias("return_money"),
            net_of_returns("money").alias("net_money"),
            total("money", where=is_sale() & col("yb_pay_flag")).alias("insured_money"),
            zero_if_null(F.sum(when(is_sale(), col("due"))))
            .cast(PRODUCT_TYPE)
            .alias("receivable"),
        )
    )


def shrinkage_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each store's monthly stock losses, net of overages, as a fraction of its sales."""
    tables = open_tables(spark, source)
    families = (Family.LOSS, Family.OVERAGE, Family.SALE)
    shrinkage = col("loss_money") - col("overage_money")
    return (
        get_bills(tables)
        .where(
            all_not_null("create_dept_id", "busi_date")
            & (~has_family(Family.SALE) | is_sale())
        )
        .transform(
            with_line_totals, tables, families, money=F.sum(F.abs(line_price("money")))
        )
        .where(all_not_null("lines"))
        .withColumns(
            {"store_id": col("create_dept_id"), "month": truncate_to_month("busi_date")}
        )
        .groupBy("tenant", "store_id", "month")
        .agg(
            *(
                total("money", where=has_family(family)).alias(f"{family}_money")
                for family in families
            )
        )
        .withColumn("shrinkage_rate", safe_divide(shrinkage, col("sale_money")))
    )
