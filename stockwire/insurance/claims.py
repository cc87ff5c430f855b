"""Insurance claim audits: duplicate claims, split bills, return matching and random sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    make_dt_interval,
    row_number,
    struct,
    when,
    xxhash64,
)

from stockwire.functions.amounts import abs_or_zero, total
from stockwire.functions.predicates import (
    is_claim,
    is_insured_bill,
    is_sale_or_return,
    is_sale_return,
    all_not_null,
    is_non_empty,
)
from stockwire.operators.running import SkewAwareWindow
from stockwire.plans.bills import join_lines_to_bills, get_bills
from stockwire.plans.master import STORE_KEY
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family


def repeated_trade_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find claims that reuse an earlier claim's insurer transaction number, across all tenants."""
    claims = (
        get_bills(open_tables(spark, source))
        .where(is_claim() & is_non_empty("yb_trade_no"))
        .select(
            "yb_trade_no",
            isnull("busi_date").alias("is_undated"),
            "busi_date",
            "tenant",
            "doc_id",
            abs_or_zero("yb_pay_money").alias("account_money"),
        )
    )
    window = SkewAwareWindow(
        ["yb_trade_no"], ["is_undated", "busi_date", "tenant", "doc_id"]
    )
    numbered = window.running(
        window.slice(claims),
        claim_no=(F.sum, lit(1)),
        first=(F.min, struct(*window.order)),
    )
    return numbered.where(col("claim_no") > 1).selectExpr(
        "tenant",
        "doc_id",
        "yb_trade_no",
        "claim_no",
        "first.tenant AS first_tenant",
        "first.doc_id AS first_doc_id",
        "account_money",
    )


def split_bill_bursts(
    spark: SparkSession, source: Source, gap_seconds: int = 600
) -> DataFrame:
    """Find bursts of claims per card and store, with at most `gap_seconds` between claims.

    A burst suggests a purchase that was split to stay under a limit. Claims in the same tumbling
    window of `gap_seconds` always belong to the same burst, so they are pre-aggregated per window
    and only the aggregates are sorted and sessionized.
    """
    store_card_key = [*STORE_KEY, "card"]
    time_buckets = (
        open_tables(spark, source)
        .bill_docs.withColumnsRenamed(
            {"retail_id": "store_id", "medical_insurance_no": "card"}
        )
        .where(
            is_claim() & all_not_null("store_id", "busi_date") & is_non_empty("card")
        )
        .groupBy(*store_card_key, F.window("busi_date", f"{gap_seconds} seconds"))
        .agg(
            F.min("busi_date").alias("started_at"),
            F.max("busi_date").alias("ended_at"),
            count("*").alias("bills"),
            F.sum(F.abs("yb_pay_money")).alias("account_money"),
        )
    )
    window = Window.partitionBy(*store_card_key).orderBy("started_at")
    gap = col("started_at") - lag("ended_at").over(window)
    return (
        time_buckets.withColumn(
            "starts_burst", gap > make_dt_interval(secs=lit(gap_seconds))
        )
        .withColumn("burst", count_if("starts_burst").over(window))
        .groupBy(*store_card_key, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("bills").alias("bills"),
            total("account_money").alias("account_money"),
        )
        .where(col("bills") > 1)
        .drop("burst")
    )


def return_to_sale_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to the latest sale at or before it with the same insurance card and product.

    A return that has no matching sale, or exceeds the quantity sold, refunds something that was
    never paid for. This as-of join uses a running window over sales and returns in time order,
    which avoids comparing each return with all earlier sales.
    """
    window = SkewAwareWindow(
        ["tenant", "medical_insurance_no", "goods_id"],
        ["busi_date", "is_return", "line_id"],
    )
    card_lines = (
        join_lines_to_bills(open_tables(spark, source), Family.SALE)
        .where(is_sale_or_return())
        .where(
            all_not_null("goods_id", "busi_date") & is_non_empty("medical_insurance_no")
        )
        .withColumns(
            {"is_return": is_sale_return(), "goods_qty": abs_or_zero("goods_qty")}
        )
        .select(*window.keys, *window.order, "goods_qty")
    )
    sale = when(~col("is_return"), struct("busi_date", "line_id", "goods_qty"))
    return (
        window.running(window.slice(card_lines), sale=(F.max, sale))
        .where("is_return")
        .selectExpr(
            "tenant",
            "line_id AS return_line_id",
            "goods_id",
            "busi_date AS returned_at",
            "sale.line_id AS sale_line_id",
            "sale.busi_date AS sold_at",
            "goods_qty > sale.goods_qty AS exceeds_sale",
        )
    )


def audit_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a random sample of `size` insured bills per store, for manual inspection.

    Bills are ranked by a seeded hash of their ids, so the sample is reproducible.
    Each task shuffles only its local top `size` bills per store.
    """
    population = (
        get_bills(open_tables(spark, source))
        .withColumnRenamed("retail_id", "store_id")
        .where(is_insured_bill() & all_not_null("store_id"))
    )
    sample_window = Window.partitionBy(*STORE_KEY).orderBy("lot", "doc_id")
    return (
        population.withColumn("lot", xxhash64(lit(seed), "tenant", "doc_id"))
        .withColumn("draw_no", row_number().over(sample_window))
        .where(col("draw_no") <= size)
        .join(
            population.groupBy(*STORE_KEY).agg(count("*").alias("population")),
            STORE_KEY,
        )
        .select(*STORE_KEY, "draw_no", "population", "doc_id", "busi_date")
    )
