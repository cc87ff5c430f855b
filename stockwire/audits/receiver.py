"""Reconciliation of the receiver's rows against the movements marked as reported in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from stockwire.functions.amounts import zero_if_null, total
from stockwire.functions.predicates import first_match, is_true, all_not_null
from stockwire.operators.unions import union_all
from stockwire.plans.ledger import MOVEMENT_KEY, reset_reported_flags
from stockwire.plans.report import movement_rows
from stockwire.plans.tenants import get_native_tenants
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.schemas import SOURCE_TABLES, create_empty_df
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Outcome

_COMPARISON_COLUMNS = (
    "bill_type",
    "busi_date",
    "retail_code",
    "goods_code",
    "goods_qty",
    "money",
)
_METRIC_COLUMNS = ("due_rows", "held_rows", "due_money", "held_money")


def receiver_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return native tenants' movements that differ between the receiver and the ledger.

    The first matching finding applies: 'lost' (expected and flagged, but never received),
    'no_movement' (not in the ledger), 'unmarked' (not flagged as reported), 'not_due' (not
    expected), 'sent_twice', or 'differs' (does not match the current report). Rows with a null
    movement id form one group per tenant.
    """
    tables = open_tables(spark, source)
    ledger = tables.among(get_native_tenants(tables)).movements.select(
        "tenant",
        col("id").alias("movement_id"),
        is_true("yb_complete_flag").alias("flagged"),
    )
    is_expected = col("due_rows") > 0
    is_received = col("held_rows") > 0
    finding = first_match(
        [
            (~is_received, when(is_expected & col("flagged"), "lost")),
            (~all_not_null("flagged"), "no_movement"),
            (~col("flagged"), "unmarked"),
            (~is_expected, "not_due"),
            (col("arrived_twice"), "sent_twice"),
            (col("differs"), "differs"),
        ]
    )
    return (
        union_all([_count_expected_and_received_rows(tables, settings), ledger])
        .groupBy(*MOVEMENT_KEY)
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in _METRIC_COLUMNS[:2]),
            *(total(name).alias(name) for name in _METRIC_COLUMNS[2:]),
            F.max("flagged").alias("flagged"),
            (F.min("first_arrival") < F.max("last_arrival")).alias("arrived_twice"),
            expr("bool_or(due_rows != held_rows) AS differs"),
        )
        .select("tenant", "movement_id", finding.alias("finding"), *_METRIC_COLUMNS)
        .where(all_not_null("finding"))
    )


def _count_expected_and_received_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Count expected and received occurrences of each distinct report row per movement."""
    empty_lots = create_empty_df(tables.spark, SOURCE_TABLES["lots"])
    reset_tables = tables.replace(
        movements=reset_reported_flags(tables.movements), lots=empty_lots
    )
    expected = movement_rows(reset_tables, settings).where(
        col("outcome") == Outcome.REPORTED
    )
    received = tables.among(get_native_tenants(tables)).received_rows
    group_cols = ("busi_doc_id", "tenant", *_COMPARISON_COLUMNS)
    is_received = all_not_null("received_at")
    return (
        union_all(
            [expected.select(*group_cols), received.select(*group_cols, "received_at")]
        )
        .groupBy(*group_cols)
        .agg(
            count_if(~is_received).alias("due_rows"),
            count_if(is_received).alias("held_rows"),
            total("money", ~is_received).alias("due_money"),
            total("money", is_received).alias("held_money"),
            F.min("received_at").alias("first_arrival"),
            F.max("received_at").alias("last_arrival"),
        )
        .withColumnRenamed("busi_doc_id", "movement_id")
    )
