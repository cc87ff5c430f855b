"""Partial ledger rebuilds, for inspecting one business area before replacing the full ledger.

Each job replaces the third-party tenants' entire ledger in `target` with that area's postings, so
it rejects a target that holds any other ledger. It quarantines source rows with a missing quantity
and returns the movements read back from the target.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwire.jobs.rebuild import write_ledger, write_postings
from stockwire.plans.postings import (
    BACK_OFFICE_FAMILIES,
    DISTRIBUTION_FAMILIES,
    STOCK_COUNT_FAMILIES,
    build_bill_postings,
    build_opening_postings,
)
from stockwire.plans.tenants import get_third_party_tenants
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.ledger import LEDGER_LOG, read_posted_movements
from stockwire.sinks.runs import Target
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Family

_PART = "part"

POSTING_COLUMNS = (
    "tenant",
    "bill_type",
    "come_from",
    "source_id",
    "store_id",
    "goods_id",
    "busi_date",
    "goods_qty",
)


def rebuild_opening(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post the opening stock of insured goods from the stock history."""
    tables = open_tables(spark, source)
    return _rebuild_part(
        "opening", build_opening_postings(tables, settings), tables, target, settings
    )


def rebuild_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post sales and customer returns of insured goods from point-of-sale bills."""
    tables = open_tables(spark, source)
    postings = build_bill_postings(tables, settings, [Family.SALE])
    return _rebuild_part("sales", postings, tables, target, settings)


def rebuild_distribution(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post the depot's deliveries to stores and the stores' returns to the depot."""
    tables = open_tables(spark, source)
    postings = build_bill_postings(tables, settings, DISTRIBUTION_FAMILIES)
    return _rebuild_part("distribution", postings, tables, target, settings)


def rebuild_purchases(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post chain tenants' purchases from and returns to external suppliers."""
    tables = open_tables(spark, source)
    postings = build_bill_postings(tables, settings, [Family.PURCHASE]).where(
        ~col("single_store")
    )
    return _rebuild_part("purchases", postings, tables, target, settings)


def rebuild_stock_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post the overages and losses from chain tenants' stock counts."""
    tables = open_tables(spark, source)
    postings = build_bill_postings(tables, settings, STOCK_COUNT_FAMILIES).where(
        ~col("single_store")
    )
    return _rebuild_part("stock_counts", postings, tables, target, settings)


def rebuild_single_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post each single-store tenant's purchases, returns and stock counts to its only store."""
    tables = open_tables(spark, source)
    postings = build_bill_postings(tables, settings, BACK_OFFICE_FAMILIES).where(
        "single_store"
    )
    return _rebuild_part("single_stores", postings, tables, target, settings)


def _rebuild_part(
    part: str,
    postings: DataFrame,
    tables: Tables,
    target: str | None,
    settings: Settings,
) -> DataFrame:
    ledger = Target(tables.spark, target)
    parts_by_run = ledger.notes(_PART)
    if any(parts_by_run.get(run_no) != part for run_no in ledger.runs_of(LEDGER_LOG)):
        raise ValueError(
            f"{ledger.folder} holds another ledger, which {part} alone would replace"
        )
    with ledger.run(f"rebuild {part} with {settings}") as run:
        run.note(_PART, part)
        write_postings(run, tables, postings)
        write_ledger(run, settings, replaced=get_third_party_tenants(tables))
    return read_posted_movements(run).select(*POSTING_COLUMNS)
