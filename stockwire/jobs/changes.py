"""Change data capture (CDC) jobs that build the current tables and the bill line history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct, when

from stockwire.functions.predicates import all_not_null
from stockwire.operators.concurrency import run_concurrently
from stockwire.operators.running import SkewAwareWindow
from stockwire.operators.unions import union_all
from stockwire.plans.changes import (
    CHANGE_LOGS,
    CHANGE_ORDER,
    LINE_LOG,
    ChangeLog,
    apply_change_logs,
)
from stockwire.sinks.runs import Run, Table, Target
from stockwire.sources.schemas import SOURCE_TABLES
from stockwire.sources.tables import Source, Tables, open_tables

_LINE_VALUE_COLUMNS = {
    name: data_type
    for name, data_type in SOURCE_TABLES["bill_lines"].items()
    if name not in LINE_LOG.key
}

CURRENT_TABLES = {
    name: Table(f"current_{name}", SOURCE_TABLES[name]) for name, _, _ in CHANGE_LOGS
}
LINE_HISTORY = Table(
    "bill_line_history",
    {
        "tenant": "string",
        "family": "string",
        "line_id": "bigint",
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        **_LINE_VALUE_COLUMNS,
    },
)


def source_change_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the change logs to the ledger, bills and lines, and write them to `CURRENT_TABLES`.

    Returns one row per key in the logs, with its change count, latest change id and merge outcome:
    inserted, updated, unchanged, deleted, or absent (missing both before and after the merge).
    """
    tables = open_tables(spark, source)
    with Target(spark, target).run("merge changes") as run:
        merged = apply_change_logs(tables)
        run_concurrently(
            spark,
            *(
                partial(run.write, CURRENT_TABLES[name], merged[name])
                for name in CURRENT_TABLES
            ),
        )
    return union_all(
        [_get_merge_outcomes(run, tables, log) for log in CHANGE_LOGS]
    ).select("table_name", "tenant", "family", "id", "changes", "change_id", "outcome")


def bill_line_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return every bill line version with its validity period (SCD Type 2).

    The version from the base table has a null `valid_from` and the current one a null `valid_to`.
    Timestamp ties resolve to the highest `change_id`, and no-op changes create no version. A line
    has no version for any period in which it is deleted.
    """
    tables = open_tables(spark, source)
    key = LINE_LOG.key
    state = struct(*_LINE_VALUE_COLUMNS)
    changed_keys = LINE_LOG.changed_keys(tables)
    snapshot = tables.bill_lines.select(*key, state.alias("state"))
    changes = tables.bill_line_changes.groupBy(
        *key, col("changed_at").alias("valid_from")
    ).agg(max_by(when(~col("deleted"), state), "change_id").alias("state"))
    versions = _build_version_history(
        union_all([snapshot.join(changed_keys, key, "semi"), changes]), key
    )
    unchanged = snapshot.join(changed_keys, key, "anti").withColumn(
        "version_no", lit(1)
    )
    history = union_all([versions, unchanged]).selectExpr(
        "*", "id AS line_id", "state.*"
    )
    with Target(spark, target).run("bill line history") as run:
        run.write(LINE_HISTORY, history)
    return run.read(LINE_HISTORY).drop("run_no")


def _build_version_history(states: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate consecutive states and return non-null ones with `version_no` and `valid_to`."""
    window = SkewAwareWindow(key, ["valid_from"])
    states = window.neighbour(window.slice(states), "state", "before", step=-1)
    transitions = states.where("NOT state <=> before")
    periods = window.neighbour(transitions, "valid_from", "valid_to", step=1).where(
        all_not_null("state")
    )
    numbered = window.running(periods, version_no=(F.sum, lit(1)))
    return numbered.select(*key, "version_no", "valid_from", "valid_to", "state")


def _get_merge_outcomes(run: Run, tables: Tables, log: ChangeLog) -> DataFrame:
    def select_changed_rows(df: DataFrame, alias: str) -> DataFrame:
        row_struct = struct(*SOURCE_TABLES[log.table]).alias(alias)
        return log.changed_rows(tables, df).select(*log.key, row_struct)

    outcome = (
        when(
            ~all_not_null("before"),
            when(all_not_null("after"), "inserted").otherwise("absent"),
        )
        .when(~all_not_null("after"), "deleted")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    latest_change_id = F.max(struct(*CHANGE_ORDER))["change_id"].alias("change_id")
    return (
        tables[log.log]
        .groupBy(log.key)
        .agg(count_distinct("change_id").alias("changes"), latest_change_id)
        .join(select_changed_rows(tables[log.table], "before"), log.key, "left")
        .join(
            select_changed_rows(run.read(CURRENT_TABLES[log.table]), "after"),
            log.key,
            "left",
        )
        .select(lit(log.table).alias("table_name"), "*", outcome.alias("outcome"))
        .drop("before", "after")
    )
