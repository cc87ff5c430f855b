"""Corrections of reported movements that were later cancelled, or whose bills changed.

The receiver is append-only. An incorrect row is offset by a *reversal* with negated quantity and
amount, and the correct rows are appended as *replacements*.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, when

from stockwire.functions.bills import SETTLEMENT_TEXTS
from stockwire.functions.predicates import is_posted
from stockwire.operators.concurrency import run_concurrently
from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.repeating import repeat_rows
from stockwire.operators.staging import stage
from stockwire.operators.unions import union_all
from stockwire.plans.changes import apply_change_logs, get_affected_movements
from stockwire.plans.increments import filter_to_eligible
from stockwire.plans.layouts import MOVEMENT_COLUMNS
from stockwire.plans.ledger import reset_reported_flags
from stockwire.plans.report import movement_rows, select_reported_rows
from stockwire.plans.tenants import get_native_tenants
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.reports import append_rows
from stockwire.sinks.runs import Run, Table, Target
from stockwire.sources.schemas import conform_to_schema
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Outcome

REVERSAL, REPLACEMENT = "reversal", "replacement"

CORRECTIONS = Table(
    "corrections",
    {"id": "string", "action": "string", "reverses_id": "bigint", **MOVEMENT_COLUMNS},
)
WITHHELD_CORRECTIONS = Table(
    "withheld_corrections",
    MOVEMENT_COLUMNS | dict.fromkeys(("outcome", *SETTLEMENT_TEXTS), "string"),
)

_REPORTED_MOVEMENT_KEY = ["busi_doc_id", "tenant"]


def report_corrections(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append and return the corrections derived from the change logs.

    A received movement is corrected if it was cancelled or its report rows have changed. If its
    bill now has an invalid amount, it is reversed and its replacement is quarantined. Runs against
    the same target skip corrections already sent; if a movement changes again, its outdated
    replacements are offset by reversals with a null `reverses_id`.
    """
    with Target(spark, target).run(f"correct with {settings}") as run:
        _write_corrections(run, open_tables(spark, source), settings)
    return run.read(CORRECTIONS).drop("id", "run_no")


def _write_corrections(run: Run, tables: Tables, settings: Settings) -> None:
    """Write corrections, recomputing only affected movements so cost scales with the change logs."""
    native_tables = tables.among(get_native_tenants(tables))
    affected_keys = stage_and_broadcast_if_small(
        get_affected_movements(native_tables).toDF(*_REPORTED_MOVEMENT_KEY)
    )
    received = stage(
        native_tables.received_rows.join(affected_keys, _REPORTED_MOVEMENT_KEY, "semi")
    )
    before, after = (
        _restrict_ledger_to_received(received, snapshot)
        for snapshot in (tables, apply_change_logs(tables))
    )
    old_expected, new_expected = run_concurrently(
        tables.spark,
        lambda: _build_expected_rows(before, settings),
        lambda: _build_expected_rows(after, settings),
    )
    old_rows, new_rows = (
        select_reported_rows(df, MOVEMENT_COLUMNS)
        for df in (old_expected, new_expected)
    )
    posted_before, posted_after = (
        snapshot.movements.where(is_posted()).selectExpr("id AS busi_doc_id", "tenant")
        for snapshot in (before, after)
    )
    sent = run.target.read(CORRECTIONS)
    candidates = (
        posted_before.subtract(posted_after),
        _diff_row_counts(new_rows, old_rows),
        sent,
    )
    keys_to_correct = stage_and_broadcast_if_small(
        stage(union_all([df.select(_REPORTED_MOVEMENT_KEY) for df in candidates]))
    )

    reversals = (
        received.join(keys_to_correct, _REPORTED_MOVEMENT_KEY, "semi")
        .withColumnRenamed("id", "reverses_id")
        .join(sent, "reverses_id", "anti")
        .withColumn("surplus", lit(-1))
    )
    replacements = _diff_against_sent(
        new_rows.join(keys_to_correct, _REPORTED_MOVEMENT_KEY, "semi"), sent
    )
    append_rows(
        run, CORRECTIONS, _build_corrections(union_all([reversals, replacements]))
    )
    withheld = new_expected.where(col("outcome") != Outcome.REPORTED)
    run.write(
        WITHHELD_CORRECTIONS,
        withheld.join(keys_to_correct, _REPORTED_MOVEMENT_KEY, "semi"),
    )


def _restrict_ledger_to_received(received: DataFrame, tables: Tables) -> Tables:
    ids = stage_and_broadcast_if_small(
        received.selectExpr("busi_doc_id AS id", "tenant").distinct()
    )
    return tables.replace(
        movements=reset_reported_flags(tables.movements.join(ids, ids.columns, "semi"))
    )


def _build_expected_rows(tables: Tables, settings: Settings) -> DataFrame:
    rows = movement_rows(filter_to_eligible(tables, settings), settings)
    return stage(conform_to_schema(rows, WITHHELD_CORRECTIONS.columns))


def _diff_row_counts(
    left: DataFrame, right: DataFrame, ignoring: tuple[str, ...] = ()
) -> DataFrame:
    """Return report rows whose counts differ, with `surplus` as the left count minus the right."""
    signed = left.withColumn("sign", lit(1)).unionByName(
        right.withColumn("sign", lit(-1))
    )
    ignored_column_aggs = (max_by(name, "sign").alias(name) for name in ignoring)
    return (
        signed.groupBy([name for name in MOVEMENT_COLUMNS if name not in ignoring])
        .agg(F.sum("sign").cast("int").alias("surplus"), *ignored_column_aggs)
        .where("surplus != 0")
    )


def _diff_against_sent(due: DataFrame, sent: DataFrame) -> DataFrame:
    """Diff `due` against unreversed replacements, ignoring `prod_date` (its fallback varies by run)."""
    replacements = sent.where(col("action") == REPLACEMENT).select(*MOVEMENT_COLUMNS)
    reversed_rows = sent.where((col("action") == REVERSAL) & isnull("reverses_id"))
    reversed_rows = _apply_sign(reversed_rows.select(*MOVEMENT_COLUMNS), lit(-1))
    return _diff_row_counts(
        due.unionByName(reversed_rows), replacements, ignoring=("prod_date",)
    )


def _build_corrections(diff: DataFrame) -> DataFrame:
    surplus = col("surplus")
    action = when(surplus > 0, REPLACEMENT).otherwise(REVERSAL)
    return _apply_sign(repeat_rows(diff, F.abs(surplus)), surplus).withColumn(
        "action", action
    )


def _apply_sign(df: DataFrame, sign: Column) -> DataFrame:
    amounts = ((name, col(name)) for name in ("goods_qty", "money"))
    return df.withColumns(
        {name: when(sign < 0, -amount).otherwise(amount) for name, amount in amounts}
    )
