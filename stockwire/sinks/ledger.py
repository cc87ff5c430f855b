"""Ledger tables written by rebuilds: movements, movement lines and store enrollments.

A run writes only the tenants it changes and records them in `LEDGER_LOG`. Marking a tenant as
`replaced` logically deletes all its earlier rows in one atomic step, even if no new rows are
written. Other tenants' rows are neither read nor rewritten.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from stockwire.functions.amounts import TOTAL_TYPE, zero_if_null
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.unions import union_all
from stockwire.plans.ledger import MOVEMENT_KEY
from stockwire.plans.postings import aggregate_max_ids
from stockwire.sinks.digests import IncrementalSummary
from stockwire.sinks.runs import Run, Table, Target
from stockwire.sources.schemas import SOURCE_TABLES
from stockwire.vocabulary import Outcome

# Source rows with their assigned ids. Rows with an outcome other than 'posted' are quarantined.
POSTINGS = Table(
    "postings",
    {
        "tenant": "string",
        "movement_id": "bigint",
        "line_id": "bigint",
        "bill_type": "int",
        "come_from": "string",
        "source_id": "bigint",
        "store_id": "bigint",
        "goods_id": "bigint",
        "busi_time": "timestamp_ntz",
        "goods_qty": TOTAL_TYPE,
        "outcome": "string",
    },
    ("outcome",),
)
MOVEMENTS = Table(
    "movements",
    {**SOURCE_TABLES["movements"], "retail_id": "bigint", "bill_type": "int"},
)
MOVEMENT_LINES = Table(
    "movement_lines", {**SOURCE_TABLES["movement_lines"], "goods_qty": TOTAL_TYPE}
)
ENROLLMENTS = Table(
    "enrollments",
    {
        "id": "bigint",
        "tenant": "string",
        "store_id": "bigint",
        "yb_type_code": "string",
        "rebuilt": "boolean",
    },
)
LEDGER_LOG = Table(
    "ledger_log",
    {
        "tenant": "string",
        "replaced": "boolean",
        "bill_type": "int",
        "rows_written": "bigint",
        "rows_withheld": "bigint",
        "last_movement_id": "bigint",
        "last_line_id": "bigint",
    },
)
LAST_IDS = IncrementalSummary(
    LEDGER_LOG,
    Table(
        "last_ids",
        {"tenant": "string", "last_movement_id": "bigint", "last_line_id": "bigint"},
    ),
    lambda snapshot, new_entries: aggregate_max_ids(union_all([snapshot, new_entries])),
)


def read_current_rows(ledger: Target, table: Table) -> DataFrame:
    """Read the `MOVEMENTS` or `MOVEMENT_LINES` rows that no later run has replaced.

    Fully replaced runs are never scanned, so their directories need not exist.
    """
    df = ledger.read(table, get_current_runs(ledger))
    log_entries = broadcast_if_small(_read_current_log_entries(ledger))
    return df.join(log_entries, ["tenant", "run_no"], "semi").select(*table.columns)


def get_current_runs(ledger: Target) -> set[int]:
    """Return the run numbers that still contribute to the current ledger."""
    return set(_read_current_log_entries(ledger).agg(collect_set("run_no")).first()[0])


def _read_current_log_entries(ledger: Target) -> DataFrame:
    """Read each tenant's log entries, starting from its latest replacement."""
    last_replacement_run = F.max(when(col("replaced"), col("run_no")))
    return (
        ledger.read(LEDGER_LOG)
        .withColumn(
            "first_run",
            zero_if_null(last_replacement_run.over(Window.partitionBy("tenant"))),
        )
        .where(col("run_no") >= col("first_run"))
    )


def read_current_enrollments(ledger: Target) -> DataFrame:
    """Read the latest enrollments. They are master data, so every change writes a full snapshot."""
    return ledger.read(ENROLLMENTS, [ledger.latest_run_of(ENROLLMENTS)]).drop("run_no")


def read_posted_movements(sink: Target | Run) -> DataFrame:
    """Read posted movements joined to their lines."""
    movements = sink.read(MOVEMENTS).withColumnRenamed("id", "movement_id")
    lines = sink.read(MOVEMENT_LINES).selectExpr(
        "tenant", "doc_id AS movement_id", "id AS line_id", "goods_qty"
    )
    return movements.join(lines, MOVEMENT_KEY).withColumn(
        "store_id", col("create_dept_id")
    )


def read_quarantined_postings(sink: Target | Run) -> DataFrame:
    """Read quarantined bill lines and history entries with their quarantine reason."""
    quarantined = sink.read(POSTINGS).where(col("outcome") != Outcome.POSTED)
    return quarantined.selectExpr(
        "run_no",
        "tenant",
        "bill_type",
        "source_id",
        "store_id",
        "goods_id",
        "outcome AS reason",
    )
