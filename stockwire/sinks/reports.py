"""Table definitions and readers for upload output.

Readers accept a `Target` to read all finished runs, or a `Run` to read only that run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
)

from stockwire.functions.amounts import total
from stockwire.functions.bills import SETTLEMENT_TEXTS
from stockwire.plans.layouts import OPENING_COLUMNS, SALE_COLUMNS
from stockwire.plans.ledger import merge_flag_bitmaps
from stockwire.sinks.digests import IncrementalSummary
from stockwire.sinks.runs import Run, Table, Target
from stockwire.sources.schemas import SOURCE_TABLES
from stockwire.vocabulary import BillType, Outcome

OPENING_ROWS = Table("opening_rows", {"id": "string", **OPENING_COLUMNS})
# The `outcome=reported` partition is the movement table; the others hold quarantined rows by reason.
MOVEMENT_ROWS = Table(
    "movement_rows",
    {"id": "string", **SALE_COLUMNS, "outcome": "string"},
    ("outcome",),
    few_partitions=True,
)
FLAG_CHANGES = Table(
    "flag_changes", {"tenant": "string", "movement_id": "bigint", "reported": "boolean"}
)
FLAG_BITMAPS = Table(
    "flag_bitmaps",
    {"tenant": "string", **dict.fromkeys(("word", "changed", "reported"), "bigint")},
)
FLAGS = IncrementalSummary(FLAG_CHANGES, FLAG_BITMAPS, merge_flag_bitmaps)
MARKED_LEDGER = Table("marked_ledger", SOURCE_TABLES["movements"])
REGISTRY_QUARANTINE = Table("registry_quarantine", SOURCE_TABLES["tenant_registry"])
RUN_LOG = Table(
    "run_log",
    {
        "tenant": "string",
        "cluster": "string",
        "outcome": "string",
        "error": "string",
        "rows_written": "bigint",
        "elapsed_seconds": "double",
    },
)


def append_rows(run: Run, table: Table, df: DataFrame) -> None:
    """Write report rows with a surrogate `id` that is unique across all runs of the table."""
    row_id = concat_ws("-", lit(run.number), monotonically_increasing_id())
    run.write(table, df.withColumn("id", row_id))


def read_reported_rows(sink: Target | Run) -> DataFrame:
    """Read the movement table, excluding quarantined rows."""
    return (
        sink.read(MOVEMENT_ROWS)
        .where(col("outcome") == Outcome.REPORTED)
        .drop("outcome")
    )


def read_quarantined_rows(sink: Target | Run) -> DataFrame:
    """Read quarantined movements with the quarantine reason and their bill's raw amount strings."""
    return (
        sink.read(MOVEMENT_ROWS)
        .where(col("outcome") != Outcome.REPORTED)
        .selectExpr(
            "run_no",
            "tenant",
            "busi_doc_id AS movement_id",
            "outcome AS reason",
            "document_code",
            *SETTLEMENT_TEXTS,
        )
    )


def read_marked_ledger(reports: Target) -> DataFrame:
    """Read the latest snapshot of the ledger with its flags."""
    return reports.read(MARKED_LEDGER, [reports.latest_run_of(MARKED_LEDGER)]).drop(
        "run_no"
    )


def read_report_entries(sink: Target | Run) -> DataFrame:
    """Union both report tables on their common columns. Opening rows get bill type 0."""
    common_columns = ("run_no", "tenant", "goods_qty")
    opening_rows = sink.read(OPENING_ROWS).selectExpr(
        *common_columns, "movement_id", f"{BillType.OPENING} AS bill_type", "0 AS money"
    )
    movement_rows = read_reported_rows(sink).selectExpr(
        *common_columns, "busi_doc_id AS movement_id", "bill_type", "money"
    )
    return opening_rows.unionByName(movement_rows)


def compute_report_totals(sink: Target | Run) -> DataFrame:
    """Aggregate report row and movement counts, quantity and amount by run, tenant and bill type."""
    return (
        read_report_entries(sink)
        .groupBy("run_no", "tenant", "bill_type")
        .agg(
            count("*").alias("report_rows"),
            count_distinct("movement_id").alias("movements"),
            total("goods_qty").alias("goods_qty"),
            total("money").alias("money"),
        )
    )
