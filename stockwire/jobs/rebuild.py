"""Rebuild the movement ledger for tenants whose third-party software stores only bills.

Posting ids are assigned once and persisted. Movements and lines are both derived from that table,
so they stay linked even if the job fails between the two writes and the sources change before the
restart.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, when

from stockwire.functions.dates import truncate_to_day, timestamp_literal
from stockwire.jobs.upload import upload
from stockwire.operators.concurrency import run_concurrently
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.unions import union_all
from stockwire.plans.postings import (
    build_all_postings,
    assign_ids,
    rebuild_enrollments,
    get_max_ledger_ids,
    explode_store_enrollments,
)
from stockwire.plans.tenants import get_third_party_tenants
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.ledger import (
    ENROLLMENTS,
    LAST_IDS,
    LEDGER_LOG,
    MOVEMENT_LINES,
    MOVEMENTS,
    POSTINGS,
    read_posted_movements,
)
from stockwire.sinks.reports import compute_report_totals
from stockwire.sinks.runs import Run, Target
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import (
    INWARD,
    OPENING_MARKER,
    OUTWARD,
    POSTED,
    BillType,
    Family,
    Outcome,
)

_LEDGER_COPIED_MARKER = "stored_ledger_copied"


def ledger_rebuild(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replace third-party tenants' ledgers and enrollments in `target`, preserving all others.

    A new target is first seeded with the other tenants' existing rows. Returns each new movement
    joined to its line, as written. Ids are never reused, even by later rebuilds.
    """
    tables = open_tables(spark, source)
    ledger_target = Target(spark, target)
    copy_stored_ledger(tables.without(get_third_party_tenants(tables)), ledger_target)
    return read_posted_movements(rebuild(tables, ledger_target, settings)).select(
        "tenant",
        "movement_id",
        "line_id",
        "create_dept_id",
        "retail_id",
        "goods_id",
        "come_from",
        "source_entity",
        "source_id",
        "status",
        "retail_flag",
        "inout_flag",
        "yb_complete_flag",
        "busi_date",
        "goods_qty",
    )


def rebuild_then_upload(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild third-party ledgers from raw bills and upload them, writing both steps to `target`.

    Returns report totals per tenant and bill type. Every rebuild creates new, unreported
    movements, so each call reports these tenants in full.
    """
    tables = open_tables(spark, source)
    output_target = Target(spark, target)
    upload_tables = _build_upload_sources(
        tables, rebuild(tables, output_target, settings)
    )
    return compute_report_totals(
        upload(upload_tables, output_target, settings, copy_ledger=True)
    ).drop("run_no")


def enroll_stores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enroll each third-party store that has a code exactly once, and return all enrollments."""
    with Target(spark, target).run(f"enroll stores with {settings}") as run:
        write_enrollments(
            run, rebuild_enrollments(open_tables(spark, source), settings)
        )
    return run.read(ENROLLMENTS).drop("id", "run_no")


def ledger_key_assignment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the gapless movement and line ids of an initial rebuild without writing a ledger."""
    tables = open_tables(spark, source)
    postings = build_all_postings(tables, settings).where(
        col("outcome") == Outcome.POSTED
    )
    postings_with_ids = assign_ids(
        postings, get_max_ledger_ids(tables.movements, tables.movement_lines), tables
    )
    return postings_with_ids.select(
        "tenant",
        "movement_id",
        "line_id",
        "bill_type",
        "source_id",
        "store_id",
        "goods_id",
    )


def rebuild(
    tables: Tables, ledger_target: Target, settings: Settings = DEFAULT_SETTINGS
) -> Run:
    """Run or resume a rebuild and return the completed run."""
    with ledger_target.run(build_rebuild_task_key(settings)) as run:
        run_concurrently(
            tables.spark,
            lambda: write_all_postings(run, tables, settings),
            lambda: write_enrollments(run, rebuild_enrollments(tables, settings)),
        )
        write_ledger(run, settings, replaced=get_third_party_tenants(tables))
    return run


def build_rebuild_task_key(settings: Settings) -> str:
    """Build the task key that lets a rebuild resume an earlier run with the same settings."""
    return f"rebuild with {settings}"


def copy_stored_ledger(tables: Tables, ledger_target: Target) -> None:
    """Seed the target with the source ledger once, skipping tenants already replaced there."""
    if ledger_target.latest_note(_LEDGER_COPIED_MARKER)[0]:
        return
    replaced_tenants = ledger_target.read(LEDGER_LOG).where("replaced").select("tenant")
    retained_tables = tables.without(broadcast_if_small(replaced_tenants.distinct()))
    null_col = lit(None)
    movements = retained_tables.movements.withColumns(
        {"retail_id": null_col, "bill_type": null_col}
    )
    with ledger_target.run("copy the stored ledger") as run:
        write_steps = [
            lambda: run.write(MOVEMENTS, movements),
            lambda: run.write(MOVEMENT_LINES, retained_tables.movement_lines),
        ]
        if not ledger_target.latest_run_of(ENROLLMENTS):
            write_steps.append(
                lambda: write_enrollments(run, explode_store_enrollments(tables))
            )
        run_concurrently(tables.spark, *write_steps)
        max_ids = get_max_ledger_ids(run.read(MOVEMENTS), run.read(MOVEMENT_LINES))
        run.write(LEDGER_LOG, _mark_replaced(max_ids))
        run.note(_LEDGER_COPIED_MARKER, "done")


def write_all_postings(run: Run, tables: Tables, settings: Settings) -> None:
    """Write the postings for a full rebuild, with ids above the source ledger's maximum ids."""
    source_max_ids = get_max_ledger_ids(tables.movements, tables.movement_lines)
    write_postings(run, tables, build_all_postings(tables, settings), source_max_ids)


def write_postings(
    run: Run, tables: Tables, postings: DataFrame, max_ids: DataFrame | None = None
) -> None:
    """Write postings with ids above the target's high-water marks and above `max_ids`, if given."""
    if run.has(POSTINGS):
        return
    LAST_IDS.refresh(run)
    target_max_ids = LAST_IDS.read(run.target)
    max_ids = target_max_ids if max_ids is None else target_max_ids.unionByName(max_ids)
    run.write(POSTINGS, assign_ids(postings, max_ids, tables))


def write_ledger(
    run: Run, settings: Settings, replaced: DataFrame | None = None
) -> None:
    """Write the run's postings as ledger rows, superseding earlier rows of `replaced` tenants."""
    lines = _read_posted_rows(run).withColumnsRenamed(
        {"line_id": "id", "movement_id": "doc_id", "store_id": "create_dept_id"}
    )
    run_concurrently(
        run.target.spark,
        lambda: write_posted_movements(run, settings),
        lambda: run.write(MOVEMENT_LINES, lines),
        lambda: run.write(LEDGER_LOG, _build_log_entries(run, replaced)),
    )


def write_posted_movements(run: Run, settings: Settings) -> None:
    """Write one posted, unreported store movement per posting."""
    is_opening = col("bill_type") == BillType.OPENING
    movements = _read_posted_rows(run).withColumns(
        {
            "id": col("movement_id"),
            "create_dept_id": col("store_id"),
            "retail_id": col("store_id"),
            "source_entity": when(is_opening, OPENING_MARKER).otherwise(""),
            "status": lit(POSTED),
            "inout_flag": (
                _movement_direction() if settings.set_direction else lit(None)
            ),
            "retail_flag": lit(True),
            "yb_complete_flag": lit(None),
            "busi_date": truncate_to_day("busi_time"),
            "created_at": timestamp_literal(settings.run_time),
        }
    )
    run.write(MOVEMENTS, movements)


def write_enrollments(run: Run, enrollments: DataFrame) -> None:
    """Write the enrollment table with sequential ids per tenant."""
    tenant_window = Window.partitionBy("tenant").orderBy("store_id", "yb_type_code")
    run.write(
        ENROLLMENTS, enrollments.withColumn("id", row_number().over(tenant_window))
    )


def _read_posted_rows(run: Run) -> DataFrame:
    return run.read(POSTINGS).where(col("outcome") == Outcome.POSTED)


def _movement_direction() -> Column:
    return when(col("bill_type").isin(*BillType.RECEIPTS), INWARD).otherwise(OUTWARD)


def _build_log_entries(run: Run, replaced: DataFrame | None) -> DataFrame:
    """Build log entries with counts per tenant and bill type, plus one per replaced tenant."""
    counts = (
        run.read(POSTINGS)
        .groupBy("tenant", "bill_type")
        .agg(
            lit(False).alias("replaced"),
            count("movement_id").alias("rows_written"),
            count_if(col("movement_id").isNull()).alias("rows_withheld"),
            F.max("movement_id").alias("last_movement_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    return counts if replaced is None else union_all([counts, _mark_replaced(replaced)])


def _mark_replaced(tenants: DataFrame) -> DataFrame:
    null_cols = dict.fromkeys(("bill_type", "rows_written", "rows_withheld"), lit(None))
    return tenants.withColumns({"replaced": lit(True), **null_cols})


def _build_upload_sources(tables: Tables, rebuild_run: Run) -> Tables:
    """Build upload inputs from only the rebuilt ledgers, with no tenant skipped as third-party."""
    enrollments = (
        rebuild_run.read(ENROLLMENTS)
        .where("rebuilt")
        .selectExpr("tenant", "store_id AS id", "array(yb_type_code) AS enrollments")
    )
    third_party_tables = tables.among(get_third_party_tenants(tables))
    return tables.replace(
        bill_docs=_map_deliveries_to_transfers(third_party_tables.bill_docs),
        bill_lines=_map_deliveries_to_transfers(third_party_tables.bill_lines),
        lots=third_party_tables.lots,
        movements=rebuild_run.read(MOVEMENTS).drop("bill_type", "retail_id", "run_no"),
        movement_lines=rebuild_run.read(MOVEMENT_LINES),
        stores=tables.stores.drop("enrollments").join(enrollments, ["tenant", "id"]),
        tenant_config=tables.tenant_config.withColumn("third_party", lit(0)),
    )


def _map_deliveries_to_transfers(bills: DataFrame) -> DataFrame:
    """Drop existing transfer bills and relabel depot deliveries as transfers.

    The upload joins inward transfers to transfer bills, but rebuilt transfers reference deliveries.
    """
    non_transfer_bills = bills.where(col("family") != Family.TRANSFER)
    return non_transfer_bills.replace(Family.DEPOT_DELIVERY, Family.TRANSFER, "family")
