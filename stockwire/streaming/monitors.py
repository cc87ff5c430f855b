"""Streaming aggregates and alerts, each upserted into its own table.

No watermark is set because bills can arrive weeks late and must still be counted. State is one
small row per key, and tasks partially aggregate before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from stockwire.functions.amounts import TOTAL_TYPE, total
from stockwire.functions.bills import net_of_returns
from stockwire.functions.dates import truncate_to_day, truncate_to_hour
from stockwire.functions.predicates import (
    is_claim,
    is_claim_or_refund,
    is_inward,
    is_posted,
    is_sale,
    is_sale_return,
    all_not_null,
    is_non_empty,
)
from stockwire.sinks.upserts import KeyedTable
from stockwire.streaming.batches import (
    AVAILABLE_NOW,
    StreamOptions,
    start_upsert_stream,
)

HOURLY_SETTLEMENTS = KeyedTable(
    "hourly_settlements",
    keys={"tenant": "string", "hour_start": "timestamp_ntz"},
    values={
        "sale_bills": "bigint",
        "return_bills": "bigint",
        "account_money": TOTAL_TYPE,
        "pooled_money": TOTAL_TYPE,
    },
)
DOUBLE_POSTINGS = KeyedTable(
    "double_postings",
    keys={
        "tenant": "string",
        "come_from": "string",
        "inward": "boolean",
        "source_id": "bigint",
    },
    values=dict.fromkeys(("postings", "lowest_id", "highest_id", "reported"), "bigint"),
)
CARD_ALERTS = KeyedTable(
    "card_alerts",
    keys={"card": "string", "sale_date": "date"},
    values={"bills": "bigint", "stores": "bigint", "account_money": TOTAL_TYPE},
)


def start_hourly_settlements(
    bill_docs: DataFrame, target: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `HOURLY_SETTLEMENTS`: insured sales and refunds by tenant and business hour."""
    hourly_df = (
        bill_docs.where(is_claim_or_refund() & all_not_null("busi_date"))
        .groupBy("tenant", truncate_to_hour("busi_date").alias("hour_start"))
        .agg(
            count_if(is_sale()).alias("sale_bills"),
            count_if(is_sale_return()).alias("return_bills"),
            net_of_returns("yb_pay_money").alias("account_money"),
            net_of_returns("yb_tc_money").alias("pooled_money"),
        )
    )
    return start_upsert_stream(HOURLY_SETTLEMENTS, hourly_df, target, options)


def start_double_postings(
    movements: DataFrame, target: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `DOUBLE_POSTINGS`: source rows posted more than once in the same direction."""
    duplicates_df = (
        movements.where(
            is_posted() & all_not_null("come_from", "source_id", "inout_flag")
        )
        .groupBy("tenant", "come_from", is_inward().alias("inward"), "source_id")
        .agg(
            count("*").alias("postings"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
            count_if("yb_complete_flag").alias("reported"),
        )
        .where(col("postings") > 1)
    )
    return start_upsert_stream(DOUBLE_POSTINGS, duplicates_df, target, options)


def start_card_alerts(
    bill_docs: DataFrame,
    target: str,
    min_bills: int = 3,
    min_stores: int = 2,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `CARD_ALERTS`: cards that reach `min_bills` claims or `min_stores` stores in a day.

    State holds the distinct stores per card and day, so each entry is bounded by the store count.
    """
    store_key = when(all_not_null("retail_id"), struct("tenant", "retail_id"))
    alerts_df = (
        bill_docs.withColumnRenamed("medical_insurance_no", "card")
        .withColumn("sale_date", truncate_to_day("busi_date"))
        .where(is_claim() & all_not_null("sale_date") & is_non_empty("card"))
        .groupBy("card", "sale_date")
        .agg(
            count("*").alias("bills"),
            size(collect_set(store_key)).alias("stores"),
            total(F.abs("yb_pay_money")).alias("account_money"),
        )
        .where((col("bills") >= min_bills) | (col("stores") >= min_stores))
    )
    return start_upsert_stream(CARD_ALERTS, alerts_df, target, options)
