"""Builders for the two report tables: opening stock and movements.

Names and other wide string columns are joined last to keep them out of shuffles.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stockwire.functions.amounts import receivable
from stockwire.functions.dates import (
    clean_expiry_date,
    clean_production_date,
    timestamp_literal,
)
from stockwire.functions.predicates import has_opening_marker, all_not_null, has_family
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.repeating import repeat_rows
from stockwire.plans.eligibility import get_eligible_movements, is_opening_stock
from stockwire.plans.flows import FLOWS, Flow
from stockwire.plans.increments import prefilter_by_keys
from stockwire.plans.layouts import MOVEMENT_COLUMNS
from stockwire.plans.ledger import with_quantity
from stockwire.plans.master import (
    GOODS_KEY,
    STORE_KEY,
    get_goods_descriptions,
    get_report_codes,
    get_store_descriptions,
)
from stockwire.plans.routing import (
    CODED_GOODS_KEY,
    get_flow_movements,
    get_usable_codes,
)
from stockwire.plans.tenants import tenant_settings
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.schemas import Columns, conform_to_schema
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Family, Outcome


def programme_only_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the movement report with at most one row per movement, using its programme code.

    Unlike in the regular report, quantities and amounts can be summed without double counting.
    """
    rows = movement_rows(
        open_tables(spark, source), replace(settings, programme_codes_only=True)
    )
    return select_reported_rows(rows, MOVEMENT_COLUMNS)


def opening_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Build one row per opening movement and distinct goods code, with the signed quantity.

    A code mapped twice doubles the quantity instead of duplicating the row. Blank codes are kept.
    """
    code_counts = (
        get_report_codes(tables, settings).groupBy(*GOODS_KEY, "goods_code").count()
    )
    run_time = timestamp_literal(settings.run_time)
    opening_keys = tables.movements.where(has_opening_marker()).selectExpr(
        "id AS doc_id", "tenant"
    )
    return (
        get_eligible_movements(tables, settings)
        .where(is_opening_stock())
        .transform(
            with_quantity, prefilter_by_keys(opening_keys, tables.movement_lines)
        )
        .join(broadcast_if_small(code_counts), GOODS_KEY)
        .transform(_with_descriptions, tables, settings)
        .withColumns(
            {
                "goods_qty": col("goods_qty") * col("count"),
                "upload_date": run_time,
                "create_date": run_time,
            }
        )
    )


def movement_rows(
    tables: Tables, settings: Settings, flows: Sequence[Flow] = FLOWS
) -> DataFrame:
    """Build one row per movement, code and store enrollment, with `outcome` 'reported'.

    A withheld movement instead gets a single row with a different outcome and its raw amount
    strings, so one pass over the large tables yields both the report and the quarantined rows.
    """
    is_reported = ~col("is_withheld")
    amount_due = receivable("goods_qty", "unit_price")
    return (
        get_flow_movements(tables, settings, flows, with_lots=True)
        .withColumn("coded_goods_id", when(is_reported, col("coded_goods_id")))
        .join(
            broadcast_if_small(get_usable_codes(tables, settings)),
            CODED_GOODS_KEY,
            "left",
        )
        .where(all_not_null("goods_code") | ~is_reported)
        .transform(repeat_rows, when(is_reported, col("enrollments")).otherwise(1))
        .transform(_with_descriptions, tables, settings)
        .withColumns(
            {
                "outcome": when(is_reported, Outcome.REPORTED).otherwise(
                    Outcome.BAD_AMOUNT
                ),
                "busi_doc_id": col("movement_id"),
                "busi_dtl_id": lit(0),
                "prod_date": clean_production_date("prod_date", settings.run_time),
                "invalid_date": clean_expiry_date("invalid_date"),
                "individual_account_pay": col("yb_pay_money"),
                "receive_money": when(has_family(Family.SALE), amount_due),
            }
        )
    )


def select_reported_rows(rows: DataFrame, schema: Columns) -> DataFrame:
    """Drop withheld rows from `movement_rows` output and conform it to a receiver schema."""
    return conform_to_schema(rows.where(col("outcome") == Outcome.REPORTED), schema)


def _with_descriptions(
    rows: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    tenants = tenant_settings(tables.spark, tables, settings).drop("third_party")
    return (
        rows.join(broadcast_if_small(get_goods_descriptions(tables)), GOODS_KEY, "left")
        .join(broadcast_if_small(get_store_descriptions(tables)), STORE_KEY, "left")
        .join(broadcast_if_small(tenants), "tenant", "left")
    )
