"""Upload pending movements to the report tables, then mark them as reported.

Flags are derived from the persisted report rows, never by re-reading the sources, and each run is
committed atomically. A run can therefore fail at any point: rerunning the job resumes it, and each
movement is reported exactly once.
"""

import logging
import time
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stockwire.functions.amounts import zero_if_null
from stockwire.functions.predicates import has_kind
from stockwire.operators.concurrency import run_concurrently
from stockwire.operators.lookups import broadcast_if_small
from stockwire.plans.flows import FLOWS, Flow
from stockwire.plans.increments import filter_to_eligible, apply_flags_for_upload
from stockwire.plans.ledger import (
    MOVEMENT_KEY,
    apply_flags,
    build_flag_changes,
    build_opening_resets,
)
from stockwire.plans.report import movement_rows, opening_rows
from stockwire.plans.routing import compute_movement_outcomes
from stockwire.plans.tenants import tenant_settings
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.reports import (
    FLAG_CHANGES,
    FLAGS,
    MARKED_LEDGER,
    MOVEMENT_ROWS,
    OPENING_ROWS,
    REGISTRY_QUARANTINE,
    RUN_LOG,
    append_rows,
    read_report_entries,
    compute_report_totals,
)
from stockwire.sinks.runs import Run, Target
from stockwire.sources.registry import classify_lines, parse_lines
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Outcome, TenantOutcome

log = logging.getLogger(__name__)


def upload_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    copy_ledger: bool = True,
) -> DataFrame:
    """Report all native tenants' opening stock and unreported insured movements.

    Returns totals for the rows written by this run, per tenant and bill type.

    Args:
        source: Directory containing the source tables, or the tables themselves.
        target: Output directory for the report tables. Runs with the same target are incremental.
        settings: Job settings, including the programme pattern and run time.
        copy_ledger: Also write a full ledger snapshot with updated flags. Later runs need only the
            flag changes, so disable this if the ledger is large and the snapshot is unused.
    """
    run = upload(
        open_tables(spark, source), Target(spark, target), settings, copy_ledger
    )
    clusters = run.read(RUN_LOG).select("tenant", "cluster")
    return (
        compute_report_totals(run)
        .join(broadcast_if_small(clusters), "tenant")
        .select(
            "tenant",
            "bill_type",
            "cluster",
            "report_rows",
            "movements",
            "goods_qty",
            "money",
        )
    )


def registry_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    registry_file: str | None = None,
) -> DataFrame:
    """Validate each tenant registry line, route each tenant, and quarantine malformed lines.

    Reads the text file `registry_file` if given, otherwise the source's registry table.
    """
    tables = open_tables(spark, source, registry_file)
    with Target(spark, target).run("load registry") as run:
        quarantine_registry(run, tables)
    return classify_lines(tables.tenant_registry)


def mark_reported(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set flags as an upload would, without writing report rows, and return old and new values.

    Use this to onboard a ledger whose pending movements were already delivered by other means.
    """
    tables = open_tables(spark, source)
    reported = compute_movement_outcomes(tables, settings).where(
        col("outcome") == Outcome.REPORTED
    )
    with Target(spark, target).run(f"mark {settings}") as run:
        run.write(
            FLAG_CHANGES, build_flag_changes(reported, build_opening_resets(tables))
        )
        write_marked_ledger(run, tables)
    key_exprs = ("tenant", "id AS movement_id")
    flags_before = tables.movements.selectExpr(
        *key_exprs, "yb_complete_flag AS flag_before"
    )
    flags_after = run.read(MARKED_LEDGER).selectExpr(
        *key_exprs, "yb_complete_flag AS flag_after"
    )
    return flags_before.join(flags_after, MOVEMENT_KEY).select(
        *flags_before.columns, "flag_after"
    )


def reopen_movements(report_target: Target, movements: DataFrame) -> None:
    """Clear the flags for the given (`tenant`, `movement_id`) keys so the next upload resends them.

    Applies whether the flag was set in the source ledger or by an earlier run.
    """
    with report_target.run() as run:
        run.write(
            FLAG_CHANGES,
            movements.selectExpr(*MOVEMENT_KEY, "false AS reported").distinct(),
        )


def upload(
    tables: Tables,
    report_target: Target,
    settings: Settings = DEFAULT_SETTINGS,
    copy_ledger: bool = False,
    tenants: Collection[str] | None = None,
    flags: DataFrame | None = None,
) -> Run:
    """Run or resume an upload for all or selected tenants and return the completed run.

    `flags` holds bitmaps of the target's flag changes not yet applied to the ledger. It defaults
    to all of the target's changes.
    """
    start_time = time.monotonic()
    if tenants is not None:
        tables = tables.only(tenants)
    with report_target.run(build_upload_task_key(settings, tenants)) as run:
        write_reports(run, tables, settings, flags)
        mark_written(run, resets=build_opening_resets(tables))
        if copy_ledger:
            write_marked_ledger(run, tables)
        elapsed_seconds = time.monotonic() - start_time
        run.write(RUN_LOG, _build_log_entries(run, tables, tenants, elapsed_seconds))
    log.info(
        "Upload %d to %s took %.1f s", run.number, report_target.folder, elapsed_seconds
    )
    return run


def build_upload_task_key(
    settings: Settings, tenants: Collection[str] | None = None
) -> str:
    """Build the task key that lets an upload resume a run with the same settings and tenants."""
    return f"upload {'all' if tenants is None else sorted(tenants)} with {settings}"


def write_reports(
    run: Run, tables: Tables, settings: Settings, flags: DataFrame | None = None
) -> None:
    """Write all outputs derived from the sources: both report tables and the quarantine tables."""
    run_concurrently(
        tables.spark,
        lambda: write_movements(run, tables, settings, flags=flags),
        lambda: write_opening_stock(run, tables, settings),
        lambda: quarantine_registry(run, tables),
    )


def quarantine_registry(run: Run, tables: Tables) -> None:
    """Quarantine the raw text of registry lines with no parsable tenant."""
    run.write(
        REGISTRY_QUARANTINE, parse_lines(tables.tenant_registry).where("tenant IS NULL")
    )


def write_opening_stock(run: Run, tables: Tables, settings: Settings) -> None:
    """Append all opening stock, whether or not an earlier run has reported it."""
    append_rows(run, OPENING_ROWS, opening_rows(tables, settings))


def write_movements(
    run: Run,
    tables: Tables,
    settings: Settings,
    flows: Sequence[Flow] = FLOWS,
    flags: DataFrame | None = None,
) -> None:
    """Append movements still pending after all earlier runs, and quarantine withheld ones."""
    if run.has(MOVEMENT_ROWS):
        return
    flow_filter = has_kind(*(flow.come_from for flow in flows))
    tables = tables.replace(movements=tables.movements.where(flow_filter))
    if run.target.latest_run_of(FLAG_CHANGES):
        tables = apply_flags_for_upload(
            tables, settings, flags or FLAGS.read(run.target)
        )
    eligible_tables = filter_to_eligible(tables, settings)
    append_rows(run, MOVEMENT_ROWS, movement_rows(eligible_tables, settings, flows))


def mark_written(run: Run, resets: DataFrame | None = None) -> None:
    """Apply any resets, then mark exactly the movements written by this run as reported."""
    run.write(FLAG_CHANGES, build_flag_changes(read_report_entries(run), resets))
    FLAGS.refresh(run)


def write_marked_ledger(run: Run, tables: Tables) -> None:
    """Write a ledger snapshot with the flag changes from this and all earlier runs applied."""
    run.write(MARKED_LEDGER, apply_flags(tables.movements, FLAGS.read(run)))


def _build_log_entries(
    run: Run, tables: Tables, tenants: Collection[str] | None, elapsed_seconds: float
) -> DataFrame:
    entries = tenant_settings(tables.spark, tables)
    if tenants is not None:
        entries = entries.where(col("tenant").isin(list(tenants)))
    outcome = when(col("third_party"), TenantOutcome.SKIPPED).otherwise(
        TenantOutcome.DONE
    )
    row_counts = read_report_entries(run).groupBy("tenant").count()
    return entries.join(row_counts, "tenant", "left").withColumns(
        {
            "outcome": outcome,
            "error": lit(None),
            "rows_written": zero_if_null("count"),
            "elapsed_seconds": lit(elapsed_seconds),
        }
    )
