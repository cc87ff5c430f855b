"""Row-level audits of how the upload's cleaning rules transform source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from stockwire.functions.amounts import is_number_or_blank
from stockwire.functions.bills import (
    SETTLEMENT_TEXTS,
    clean_settlement,
    has_valid_settlement,
)
from stockwire.functions.dates import (
    clean_expiry_date,
    is_plausible_date,
    clean_production_date,
)
from stockwire.functions.predicates import has_family
from stockwire.plans.bills import get_bills, lots
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.runs import Table, Target
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family

BILL_QUARANTINE = Table(
    "bill_quarantine",
    {
        "tenant": "string",
        "doc_id": "bigint",
        **dict.fromkeys(SETTLEMENT_TEXTS, "string"),
    },
)


def settlement_cleaning(
    spark: SparkSession, source: Source, target_path: str | None = None
) -> DataFrame:
    """Return each POS bill's insurance flags and amounts, normalized for the receiver.

    Bills with a non-numeric amount string have `valid` set to false, and their raw strings are
    written to the quarantine table under `target_path`.
    """
    pos_bills = get_bills(open_tables(spark, source)).where(has_family(Family.SALE))
    with Target(spark, target_path).run() as run:
        run.write(BILL_QUARANTINE, pos_bills.where(~has_valid_settlement()))
    cleaned_cols = {"valid": has_valid_settlement(), **clean_settlement()}
    for name in SETTLEMENT_TEXTS:
        cleaned_cols[name] = when(is_number_or_blank(name), cleaned_cols[name])
    return pos_bills.withColumns(cleaned_cols).select("tenant", "doc_id", *cleaned_cols)


def lot_date_cleaning(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each lot's cleaned dates, flagging invalid dates that were replaced with defaults."""
    return lots(open_tables(spark, source)).select(
        "tenant",
        "lot_id",
        "lot_no",
        clean_production_date("prod_date", settings.run_time).alias("prod_date"),
        clean_expiry_date("invalid_date").alias("invalid_date"),
        (~is_plausible_date("prod_date")).alias("prod_replaced"),
        (~is_plausible_date("invalid_date")).alias("invalid_replaced"),
    )
