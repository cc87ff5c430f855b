"""Ledger replica maintained from a change data capture (CDC) stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stockwire.plans.changes import CHANGE_ORDER, MOVEMENT_LOG
from stockwire.sinks.runs import Run, Target
from stockwire.sinks.upserts import KeyedTable
from stockwire.sources.schemas import SOURCE_TABLES
from stockwire.sources.tables import Source, open_tables
from stockwire.streaming.batches import AVAILABLE_NOW, StreamOptions, start_run_stream

_KEYS = {"tenant": "string", "id": "bigint"}
_COLUMNS = SOURCE_TABLES["movements"] | SOURCE_TABLES["movement_changes"]

# Deletes are kept as tombstones so that a late-arriving older change cannot restore the row.
LEDGER_REPLICA = KeyedTable(
    "ledger_replica",
    _KEYS,
    {name: data_type for name, data_type in _COLUMNS.items() if name not in _KEYS},
    latest_by=CHANGE_ORDER,
)


def start_ledger_replica(
    changes: DataFrame,
    source: Source,
    target: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply a stream of `movement_changes` to a replica bootstrapped from the source ledger.

    The latest change to each movement wins, even with out-of-order or duplicate delivery. The
    stream itself is stateless.
    """
    replica = Target(changes.sparkSession, target)
    if not replica.latest_run_of(LEDGER_REPLICA.snapshots):
        tables = open_tables(replica.spark, source)
        cdc_defaults = {"deleted": lit(False), **dict.fromkeys(CHANGE_ORDER, lit(None))}
        with replica.run("start the replica") as run:
            run.write(
                LEDGER_REPLICA.snapshots, tables.movements.withColumns(cdc_defaults)
            )

    def apply_changes(run: Run, batch_df: DataFrame) -> None:
        LEDGER_REPLICA.upsert(run, MOVEMENT_LOG.last_changes(batch_df))

    return start_run_stream("ledger_replica", changes, target, apply_changes, options)


def replicated_movements(replica: Target) -> DataFrame:
    """Return the replica's non-deleted movements with the id and time of their latest change."""
    return LEDGER_REPLICA.read(replica).where("NOT deleted").drop("deleted")
