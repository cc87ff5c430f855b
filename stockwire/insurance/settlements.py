"""Insurance settlement totals, distinct buyer counts and payment reconciliation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from stockwire.functions.amounts import (
    TOTAL_TYPE,
    abs_or_zero,
    zero_if_null,
    text_to_amount,
)
from stockwire.functions.bills import SETTLEMENT_TEXTS, net_of_returns
from stockwire.functions.dates import truncate_to_month
from stockwire.functions.predicates import (
    is_claim,
    is_claim_or_refund,
    is_insured_bill,
    is_sale,
    is_sale_return,
    all_not_null,
    is_non_empty,
    null_if_empty,
)
from stockwire.plans.bills import BILL_KEY, get_bills, with_line_totals
from stockwire.sources.tables import Source, open_tables

# Maps each payer of an insured bill to the numeric column that holds its share.
PAYERS = {
    "account_money": "yb_pay_money",
    "cash_money": "yb_cash_money",
    "pooled_money": "yb_tc_money",
    "civil_money": "yb_gwy_money",
}

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def insurance_settlement_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each fund's payments, net of refunds, by tenant, month, area and insured person type.

    Amounts come from the bills because the movement report repeats a bill's amounts on every row.
    """
    person_id = null_if_empty("yb_id_card")
    return (
        open_tables(spark, source)
        .bill_docs.where(is_claim_or_refund())
        .groupBy(
            "tenant",
            truncate_to_month("busi_date").alias("month"),
            "yb_area",
            "yb_person_type",
        )
        .agg(
            count_if(is_sale()).alias("sale_bills"),
            count_if(is_sale_return()).alias("return_bills"),
            count_distinct(person_id).alias("persons"),
            *(net_of_returns(column).alias(name) for name, column in PAYERS.items()),
        )
    )


def settlement_mismatches(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find insured bills whose payments differ from their line total by more than `tolerance`."""
    tables = open_tables(spark, source)
    payments = [*PAYERS.values(), *(text_to_amount(name) for name in SETTLEMENT_TEXTS)]
    return (
        get_bills(tables)
        .where(is_insured_bill())
        .select(
            *BILL_KEY,
            sum(abs_or_zero(payment) for payment in payments)
            .cast(TOTAL_TYPE)
            .alias("paid"),
        )
        .transform(with_line_totals, tables, billed=F.sum(F.abs("real_money")))
        .select("tenant", "doc_id", "paid", zero_if_null("billed").alias("billed"))
        .withColumn("difference", (col("paid") - col("billed")).cast(TOTAL_TYPE))
        .where(F.abs("difference") > tolerance)
    )


def approx_insured_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct insured buyers per tenant and month; null in either marks a total row.

    Bills are scanned once to build a HyperLogLog sketch per tenant and month. Totals merge these
    sketches, so a person who appears in several tenants or months is counted only once.
    """
    return (
        open_tables(spark, source)
        .bill_docs.where(
            is_claim() & all_not_null("busi_date") & is_non_empty("yb_id_card")
        )
        .groupBy("tenant", truncate_to_month("busi_date").alias("month"))
        .agg(
            count("*").alias("bills"),
            hll_sketch_agg("yb_id_card", _SKETCH_BITS).alias("sketch"),
        )
        .cube("tenant", "month")
        .agg(
            F.sum("bills").alias("bills"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )
